"""Statistics on small made-up listings, and properties on the stored tables."""

import math
import os

from pyspark.sql import functions as F

from rentlens.operators import report, stats
from rentlens.sources import tables

DISTRICTS = [("card", 0, "a", "天心区", 40), ("card", 1, "b", "望城", 40), ("card", 2, "c", "松湖区", 0),
             ("list", 0, "1", "东湾", 4)]


def listings(spark, rows):
    full = [(f"e{i}", area, price, "card", "u", i, None) for i, (area, price) in enumerate(rows)]
    return spark.createDataFrame(
        full,
        "addr string, area string, price string, profile string, source_url string, item_pos int, crawled_at timestamp",
    )


def districts(spark):
    return spark.createDataFrame(DISTRICTS, "profile string, pos int, slug string, area string, n_pages int")


def test_summary_median_stack_and_empty_district(spark):
    rows = [("天心区", p) for p in ("100", "200", "300", "400", "面议", None, "49", "40001")]
    rows += [("望城区", "1000"), ("望城", "1000"), ("望城", "1000")]
    s = stats.district_summary(listings(spark, rows), districts(spark)).collect()
    assert [tuple(r) for r in s] == [
        (0, "天心区", 100, 400, 250.0, 200.0),
        (1, "望城", 1000, 1000, 1000.0, 1000.0),
        (2, "松湖区", None, None, None, None),
    ]
    series = report.stack_series(report.chart_series(stats.district_summary(listings(spark, rows), districts(spark))))
    tops = [r.stack_hi for r in series.where("pos = 0").orderBy("stat_pos").collect()]
    assert tops == [100.0, 500.0, 750.0, 950.0]
    empty = series.where("pos = 2").collect()
    assert len(empty) == 4 and all(r.value is None and r.stack_hi is None for r in empty)
    matrix = report.summary_matrix(stats.district_summary(listings(spark, rows), districts(spark))).collect()
    assert matrix[3].values == [200.0, 1000.0, None]


def _rank_ok(prices, m, q=0.5, eps=0.01):
    n = len(prices)
    below = sum(p < m for p in prices)
    at_most = sum(p <= m for p in prices)
    return m in prices and below + 1 <= math.ceil((q + eps) * n) and at_most >= math.floor((q - eps) * n)


def test_approx_median_and_deciles_within_rank_error(spark, sf001):
    lr = tables.listings_raw(spark, sf001)
    d = tables.districts(spark, sf001)
    valid = stats.valid_by_area(lr).collect()
    by_area = {}
    for r in valid:
        by_area.setdefault(r.area, []).append(r.price)
    for r in stats.median_by_district(lr).collect():
        assert _rank_ok(by_area[r.area], r.median_price)
    for r in stats.price_quantiles_by_district(lr, d).collect():
        assert _rank_ok(by_area[r.area], r.price, q=r.q)


def test_exact_summary_unchanged_by_partitioning(spark, sf001):
    lr = tables.listings_raw(spark, sf001)
    d = tables.districts(spark, sf001)
    a = [tuple(r) for r in stats.district_summary(lr, d).collect()]
    b = [tuple(r) for r in stats.district_summary(lr.repartition(17), d).collect()]
    c = [tuple(r) for r in stats.district_summary(lr.coalesce(1), d).collect()]
    assert a == b == c


def test_distinct_estates_are_counted_exactly(spark, sf001):
    lr, d = tables.listings_raw(spark, sf001), tables.districts(spark, sf001)
    rows = stats.configured_valid(lr.where(F.col("addr").isNotNull()), d, ["addr"])
    want = {r.pos: r.n for r in rows.groupBy("pos").agg(F.count_distinct("addr").alias("n")).collect()}
    got = {r.pos: r.estates for r in stats.distinct_estates_by_district(lr, d).collect()}
    assert got == {pos: want.get(pos, 0) for pos in got} and set(want) <= set(got)


def test_histogram_sums_to_valid_rows(spark, sf001):
    lr = tables.listings_raw(spark, sf001)
    d = tables.districts(spark, sf001)
    hist = {r.pos: r.s for r in stats.price_histogram_by_district(lr, d).groupBy("pos").agg(F.sum("listings").alias("s")).collect()}
    aligned = {r.pos: r.listings for r in stats.align_districts(lr, d).collect()}
    assert {k: v for k, v in aligned.items() if v} == hist
    assert os.path.isdir(sf001)
