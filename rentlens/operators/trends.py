"""Rents over time and over every grouping of site, district and month."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.operators.cleaning import filter_price_range
from rentlens.operators.stats import quantile, summary_from_counts, utc_month

# Size of a sketch: quantiles of any number of prices are then within about 0.3% of their rank.
SKETCH_K = 1024


def _priced(listings_raw: DataFrame, *columns: str) -> DataFrame:
    """Valid listings with a district name: (profile, area, *columns, price, crawled_at)."""
    rows = listings_raw.where("area IS NOT NULL").select("profile", "area", *columns, "price", "crawled_at")
    return filter_price_range(rows)


def rent_cube(listings_raw: DataFrame, districts: DataFrame) -> DataFrame:
    """Rent statistics by site, district and month with all subtotals.

    Listings are counted per price once. All groupings are made of these counts, so the
    medians are exact and the listings are read and shuffled only once."""
    priced = _priced(listings_raw).withColumn("month", utc_month("crawled_at"))
    counts = priced.groupBy("profile", "area", "month", "price").agg(F.count(F.lit(1)).alias("n"))
    conf = districts.select("profile", "pos", "area")
    profile, pos, area, month = (F.col(c) for c in ("profile", "pos", "area", "month"))
    groups = ["profile", "pos", "area", "month", "price"]
    by_district = counts.join(conf, ["profile", "area"]).groupingSets(
        [[profile, pos, area, month, F.col("price")], [profile, pos, area, F.col("price")]], *groups
    )
    # a listing whose name several districts have counts once here
    by_site = counts.join(conf, ["profile", "area"], "left_semi").groupingSets(
        [[profile, month, F.col("price")], [profile, F.col("price")], [month, F.col("price")], [F.col("price")]],
        "profile", "month", "price",
    )
    n = F.sum("n").alias("n")
    by_site = by_site.agg(n).withColumns({"pos": F.lit(None).cast("int"), "area": F.lit(None).cast("string")})
    return summary_from_counts(by_district.agg(n).unionByName(by_site), ["profile", "pos", "area", "month"])


def _monthly_medians(listings_raw: DataFrame, *columns: str) -> DataFrame:
    priced = _priced(listings_raw, *columns).withColumn("month", utc_month("crawled_at"))
    return priced.groupBy("profile", "area", *columns, "month").agg(quantile("price").alias("median_price"))


def price_drift_alerts(listings_raw: DataFrame, districts: DataFrame) -> DataFrame:
    """Districts and months whose median rent lies outside the range of all earlier months."""
    earlier = Window.partitionBy("profile", "pos").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    medians = _monthly_medians(listings_raw).join(districts.select("profile", "pos", "area"), ["profile", "area"])
    ranged = medians.select(
        "profile",
        "pos",
        "area",
        "month",
        "median_price",
        F.min("median_price").over(earlier).alias("earlier_min"),
        F.max("median_price").over(earlier).alias("earlier_max"),
        F.count("median_price").over(earlier).alias("earlier_months"),
    )
    return ranged.where("median_price < earlier_min OR median_price > earlier_max")


def rent_index(listings_raw: DataFrame, districts: DataFrame) -> DataFrame:
    """Each district's rent level by month, 100 in its first month.

    A step is the geometric mean of the changes of the estates listed in both months, so
    estates that come or go do not move the index."""
    medians = _monthly_medians(listings_raw.where("addr IS NOT NULL"), "addr")
    months = medians.select("profile", "area", "month").distinct().withColumn(
        "previous", F.lag("month").over(Window.partitionBy("profile", "area").orderBy("month"))
    )
    estate = Window.partitionBy("profile", "area", "addr").orderBy("month")
    steps = medians.withColumns(
        {"last_month": F.lag("month").over(estate), "change": F.ln(F.col("median_price") / F.lag("median_price").over(estate))}
    )
    both = F.col("last_month") == F.col("previous")
    steps = steps.join(months, ["profile", "area", "month"]).groupBy("profile", "area", "month").agg(
        F.count(F.when(both, F.col("change"))).alias("estates"), F.avg(F.when(both, F.col("change"))).alias("step")
    )
    level = 100 * F.exp(F.sum(F.coalesce("step", F.lit(0.0))).over(Window.partitionBy("profile", "area").orderBy("month")))
    steps = steps.withColumn("rent_index", level)
    return steps.join(districts.select("profile", "pos", "area"), ["profile", "area"]).select(
        "profile", "pos", "area", "month", "estates", "rent_index"
    )


def store_daily_sketches(spark: SparkSession, listings_raw: DataFrame, out_dir: str) -> DataFrame:
    """(profile, area, day, listings, sketch): a summary of each district's valid rents
    of a UTC day, written to ``out_dir``."""
    day = F.to_date(F.convert_timezone(None, F.lit("UTC"), "crawled_at"))
    priced = _priced(listings_raw).withColumns({"day": day, "price": F.col("price").cast("bigint")})
    daily = priced.groupBy("profile", "area", "day").agg(
        F.count(F.lit(1)).alias("listings"), F.kll_sketch_agg_bigint("price", SKETCH_K).alias("sketch")
    )
    path = os.path.join(out_dir, "daily_sketches")
    daily.write.parquet(path)
    return spark.read.schema(daily.schema).parquet(path)


def rents_of_spans(daily: DataFrame, districts: DataFrame, qs: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Quantiles of every span of months from daily sketches alone.

    Days are merged into months, and each span is its predecessor plus one more month."""
    month = F.trunc("day", "month").cast("date").alias("to_month")
    months = daily.groupBy("profile", "area", month).agg(
        F.sum("listings").alias("listings"), F.kll_merge_agg_bigint("sketch").alias("sketch")
    )
    months = months.join(districts.select("profile", "pos", "area"), ["profile", "area"])
    starts = months.select("profile", "pos", F.col("to_month").alias("from_month"))
    span = Window.partitionBy("profile", "pos", "from_month").orderBy("to_month")
    spans = starts.join(months, ["profile", "pos"]).where("from_month <= to_month").select(
        "profile",
        "pos",
        "area",
        "from_month",
        "to_month",
        F.sum("listings").over(span).alias("listings"),
        F.kll_merge_agg_bigint("sketch").over(span).alias("sketch"),
    )
    answers = [
        F.struct(F.lit(q).alias("q"), F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("double").alias("price")) for q in qs
    ]
    return spans.select("profile", "pos", "area", "from_month", "to_month", F.inline(F.array(*answers)), "listings").select(
        "profile", "pos", "area", "from_month", "to_month", "q", "listings", "price"
    )
