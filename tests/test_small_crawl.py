"""Jobs on a small made-up crawl whose expected rows are worked out by hand."""

import codecs
import datetime as dt
import os

import pytest

from rentlens.functions.price import parse_price
from rentlens.plans import jobs
from rentlens.sources import tables

MARCH, APRIL = dt.datetime(2026, 3, 5), dt.datetime(2026, 4, 5)


def card(*listings):
    """A card page: the address is the sixth text node, after its first character."""
    return "".join(
        f'<div class="lp_wrap"><div><div>a<i></i>b<i></i>c<i></i>d<i></i>e<i></i>x[{addr}]</div></div>'
        f"<div><p><span>{price}</span></p></div></div>"
        for addr, price in listings
    ) + '<div class="lp_wrap hot">promo</div>'


def listing_page(*listings):
    return "".join(
        f'<span class="list-addr"><a><i>{addr}</i><i>{area}</i><i>/</i><i>{sub}</i></a></span>'
        f'<em class="list-price big"><b>{price}</b></em>'
        for addr, area, sub, price in listings
    )


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("crawl"))
    districts = [("card", 0, "east", "东区", 2), ("card", 1, "west", "西区", 0), ("list", 0, "1", "湖区", 1)]
    spark.createDataFrame(districts, tables.DISTRICTS_SCHEMA).write.parquet(f"{folder}/districts.parquet")
    one, two = [r.url for r in jobs.frontier_path(spark, folder).orderBy("page_no").collect()]
    three = jobs.frontier_query(spark, folder).first().url
    broken = card(("乙苑", "100")).replace("<span>100</span>", "")
    page = listing_page(("丙苑", "湖区", "南", "800"), ("丁苑", "山区", "", "900"))
    rows = [
        (one, "card", "east", 1, 1, 503, MARCH, None, None),
        (one, "card", "east", 1, 2, 200, MARCH, "GBK", card(("甲苑", "1500.7"), ("乙苑", "500")).encode("gbk")),
        (one, "card", "east", 1, 3, 200, APRIL, None, card(("甲苑", "1600"), ("乙苑", "500")).encode()),
        (two, "card", "east", 2, 1, 200, MARCH, "hex", b"00"),
        (two, "card", "east", 2, 2, 200, APRIL, None, broken.encode()),
        (three, "list", "1", 1, 1, 200, MARCH, "gbk", page.encode()),
        (three, "list", "1", 1, 2, 200, APRIL, None, page.encode()),
    ]
    responses = spark.createDataFrame(rows, tables.RESPONSES_SCHEMA)
    responses.write.parquet(f"{folder}/responses.parquet")
    text = 'addr,area,price\n"a, ""b""\nc",东区,1000\n,湖区,60\naddr,area,price\n'
    files = [
        ("/top.csv", codecs.BOM_UTF8 + text.encode()),
        ("/landing/card/deep/er/_tmp.csv", b"address,area,price\r\nx,\xe4\xb8\x9c\xe5\x8c\xba,70\r\n"),
        ("/landing/card/天心 1%.CSV", "area,price,addr\n东区,80,y".encode()),
        ("/landing/list/only-header", b"address,area,price\r\n"),
    ]
    dumps = [(path, MARCH, len(content), content) for path, content in files]
    spark.createDataFrame(dumps, tables.CSV_DUMPS_SCHEMA).write.parquet(f"{folder}/csv_dumps.parquet")
    return folder, one, two, three


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_page_jobs(spark, crawl):
    folder, one, two, three = crawl
    assert [(r.url, r.item_pos) for r in jobs.select_class_exact(spark, folder).collect()] == [(one, 0), (one, 1)]
    tokens = jobs.select_class_token(spark, folder).collect()
    assert [(r.item_pos, r.text) for r in tokens] == [(0, "丙苑湖区/南"), (1, "丁苑山区/")]
    assert rows(jobs.extract_list_locations(spark, folder)) == [(three, 0, "丙苑", "湖区", "南", True), (three, 1, "丁苑", "山区", None, True)]
    assert rows(jobs.extract_list_prices(spark, folder)) == [(three, 0, "800", True), (three, 1, "900", True)]
    texts = {(r.url, r.attempt): r.html for r in jobs.decode_body(spark, folder).collect()}
    assert "甲苑" in texts[one, 2] and texts[two, 1] is None and "丙苑" in texts[three, 1] and len(texts) == 6
    assert {r.url: r.attempt for r in jobs.scan_pages(spark, folder).collect()} == {one: 2, two: 1, three: 1}
    audit = {(r.profile, r.charset): (r.pages, r.undecodable) for r in jobs.charset_audit(spark, folder).collect()}
    assert audit == {("card", "GBK"): (1, 0), ("card", "hex"): (1, 1), ("list", "gbk"): (1, 0)}
    coverage = {r.area: (r.fetched, r.rejected, r.accepted, r.pending, r.listings) for r in jobs.district_coverage(spark, folder).collect()}
    assert coverage == {"东区": (2, 1, 1, 0, 2), "西区": (0, 0, 0, 0, 0), "湖区": (1, 0, 1, 0, 2)}


def test_reports_from_pages(spark, crawl):
    folder = crawl[0]
    report = {(r.area, r.stat_pos): (r.value, r.stack_lo, r.stack_hi) for r in jobs.rent_report(spark, folder).collect()}
    assert [report["东区", i] for i in range(4)] == [(500, 0, 500), (1500, 500, 2000), (1000, 2000, 3000), (500, 3000, 3500)]
    assert report["西区", 2] == (None, None, None)
    lists = {r.stat_pos: (r.area, r.value) for r in jobs.rent_report_list(spark, folder).collect()}
    assert lists == {i: ("湖区", 800) for i in range(4)}


def test_changes_and_repeated_runs(spark, crawl):
    folder, one, _, _ = crawl
    changes = jobs.listing_change_log(spark, folder)
    assert rows(changes.select("url", "attempt", "addr", "price", "before", "after")) == [
        (one, 3, "甲苑", "1500.7", 1, 0),
        (one, 3, "甲苑", "1600", 0, 1),
    ]
    stores = rows(jobs.repeat_crawl_runs(spark, folder))
    cards = [("card", "乙苑", "东区", "500"), ("card", "甲苑", "东区", "1600")]
    assert stores == sorted(cards + 2 * [("list", "丙苑-南", "湖区", "800"), ("list", "丁苑-Null", "山区", "900")], key=repr)


def test_price_ends_with_the_text(spark):
    texts = ["1500.7", "1500.7 ", "1500.7 ", "1500.7\u0085", "1500\n"]
    found = spark.createDataFrame([(t,) for t in texts], "p string").select(parse_price("p")).collect()
    assert [r[0] for r in found] == [1500, None, None, None, 1500]


def test_estate_prices_by_month(spark, tmp_path):
    folder = str(tmp_path)
    rows = [("a", "东区", p, "card", "u", i, day) for i, (p, day) in enumerate([("100", MARCH), ("300", MARCH), ("250", APRIL), ("x", APRIL)])]
    rows += [("a", "东区", "900", "list", "u", 9, MARCH), (None, "东区", "900", "card", "u", 10, MARCH)]
    spark.createDataFrame(rows, tables.LISTINGS_SCHEMA).write.parquet(f"{folder}/listings_raw.parquet")
    spark.createDataFrame([("card", 0, "east", "东区", 1)], tables.DISTRICTS_SCHEMA).write.parquet(f"{folder}/districts.parquet")
    found = jobs.estate_price_changes(spark, folder).orderBy("month").collect()
    assert [tuple(r)[3:] for r in found] == [
        ("a", dt.date(2026, 3, 1), 100.0, None, None, None),
        ("a", dt.date(2026, 4, 1), 250.0, dt.date(2026, 3, 1), 100.0, 150.0),
    ]
