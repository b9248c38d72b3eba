"""Markup cases for both sites, and an ingest round trip: listings rendered
into pages in Spark, parsed back, and compared with the rows they came from.

All markup, addresses and URLs here are made up for the tests."""

import pyarrow as pa
from pyspark.sql import functions as F

from rentlens.operators import crawl, extract, stats
from rentlens.operators.html_parse import page_groups, parse_pages
from rentlens.sources import tables
from rentlens.sources.tables import DISTRICTS_SCHEMA

CARD_OK = (
    '<div class="lp_wrap"><div><div>a<br>b<br>c<br>d<br>e<br>: [Estate 7] </div></div>'
    "<div><p><span>1500</span></p></div></div>"
)


def pages_df(spark, items, profile):
    rows = [(f"u{i}", profile, "s", 1, 1, None, html.encode("utf-8")) for i, html in enumerate(items)]
    return spark.createDataFrame(
        rows, "url string, profile string, slug string, page_no int, attempt int, charset string, body binary"
    )


def checked(spark, items, profile):
    return extract.quarantine(parse_pages(pages_df(spark, items, profile))).orderBy("url")


def test_card_cases(spark):
    split = (
        '<div class="lp_wrap"><div><div>a<br>b<br>c</div><div>d<br>e<br>:[A-[B] C]</div></div>'
        "<div><p><span>900</span></p></div></div>"
    )
    hot = CARD_OK.replace('class="lp_wrap"', 'class="lp_wrap hot"')
    few = CARD_OK.replace("e<br>", "")
    no_price = CARD_OK.replace("<span>1500</span>", "<span></span>")
    items = [CARD_OK, split, hot, few, no_price, "<html><body>nothing</body></html>"]
    c = checked(spark, items, "card").collect()
    assert [r.accepted for r in c] == [True, True, True, False, False, True]
    rows = extract.extract_card_listings(checked(spark, items[:3], "card")).orderBy("url").collect()
    assert [(r.addr, r.price) for r in rows] == [("Estate 7", "1500"), ("A-[B] C", "900")]


LIST_ROW = (
    '<span class="list-addr"><em>Estate 7</em><em>[<a>North</a>-<a>{sub}</a>]</em></span>'
    '<span class="list-price"><b>{price}</b></span>'
)


def test_list_cases(spark):
    ok = LIST_ROW.format(sub="N", price="1500")
    empty_sub = LIST_ROW.format(sub="", price="1500")
    hot = ok.replace('class="list-addr"', 'class="list-addr hot"')
    empty_b = LIST_ROW.format(sub="N", price="")
    no_b = ok.replace("<b>1500</b>", "1500")
    text_inside = ok.replace("<em>Estate 7</em>", " <em>Estate 7</em>")
    two_prices = ok + '<span class="list-price"><b>2000</b></span>'
    items = [ok, empty_sub, hot, empty_b, no_b, text_inside, two_prices]
    c = checked(spark, items, "list")
    assert [r.accepted for r in c.collect()] == [True, True, True, True, False, False, False]
    rows = extract.zip_listing_fields(c).orderBy("url").collect()
    assert [(r.addr, r.area, r.price) for r in rows] == [
        ("Estate 7-N", "North", "1500"),
        ("Estate 7-Null", "North", "1500"),
        ("Estate 7-N", "North", "1500"),
        ("Estate 7-N", "North", None),
    ]


def test_unclosed_b_in_ad_block_does_not_swallow_listings(spark):
    page = '<div class="ad">ad<b>promo</div>' + LIST_ROW.format(sub="N", price="1500")
    rows = extract.zip_listing_fields(checked(spark, [page], "list")).collect()
    assert [(r.addr, r.price) for r in rows] == [("Estate 7-N", "1500")]


def test_address_without_text_keeps_its_sub_area(spark):
    """Its page still pairs prices with addresses; only the quarantine rules turn it down."""
    page = LIST_ROW.format(sub="N", price="1500").replace("Estate 7", "<u><i>a</i><i>b</i></u>")
    facts = parse_pages(pages_df(spark, [page], "list"))
    assert [tuple(r)[1:] for r in extract.list_locations(facts).collect()] == [(0, None, "North", "N", True)]
    assert not extract.quarantine(facts).first().accepted
    paired = extract.zip_listing_fields(extract.quarantine(facts.withColumn("stray_sub", F.lit(False))))
    assert [(r.addr, r.area, r.price) for r in paired.collect()] == [(None, "North", "1500")]


def test_rent_per_square_metre(spark):
    def card(size, price):
        nodes = f"a<br>{size}<br>c<br>9㎡<br>e<br>: [Estate]"
        return f'<div class="lp_wrap"><div><div>{nodes}</div></div><div><p><span>{price}</span></p></div></div>'

    cards = [(" 50㎡ ", "1000"), ("0㎡", "1000"), ("x50㎡", "900"), ("12.5㎡", "500.9"), ("40㎡", "面议"), ("50.㎡", "1800"), ("25㎡", "1000")]
    districts = spark.createDataFrame([("card", 0, "s", "East", 1), ("card", 1, "t", "West", 1)], DISTRICTS_SCHEMA)
    pages = checked(spark, ["".join(card(*c) for c in cards)], "card")
    found = stats.rent_rates(extract.card_listings(pages, districts, more=("size",)), districts).orderBy("pos").collect()
    # rates 20, 100, 40, 200 and 40: where the first node is no size, the next one of square metres counts
    assert tuple(found[0]) == (0, "East", 5, 20.0, 200.0, 80.0, 40.0)
    assert tuple(found[1]) == (1, "West", 0, None, None, None, None)


def test_bodies_are_looked_up_without_sorting(spark, sf001):
    df = crawl.first_ok_response(tables.responses(spark, sf001))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "Sort [" not in plan


def test_bad_bytes_reject_page(spark):
    df = pages_df(spark, [CARD_OK], "card").withColumn("body", F.concat("body", F.unhex(F.lit("FF"))))
    c = extract.quarantine(parse_pages(df)).collect()
    assert not c[0].accepted and c[0].reason


def test_gbk_card_page(spark):
    page = CARD_OK.replace("Estate 7", "天心 花园")
    rows = [("u", "card", "s", 1, 1, "GBK", page.encode("gbk"))]
    df = spark.createDataFrame(
        rows, "url string, profile string, slug string, page_no int, attempt int, charset string, body binary"
    )
    out = extract.extract_card_listings(parse_pages(df)).collect()
    assert [(r.addr, r.price) for r in out] == [("天心 花园", "1500")]


def test_card_round_trip(spark):
    """Listings with odd text rendered as card pages come back unchanged."""
    listings = [
        (1, 0, "Estate A", "1500"),
        (1, 1, "Estate, B", "面议"),
        (1, 2, "Estate [C] east", " 900 "),
        (2, 0, "Estate &amp; D", "12"),
    ]
    df = spark.createDataFrame(listings, "page int, item int, addr string, price string")
    card = F.concat(
        F.lit('<div class="lp_wrap"><div><div>a<br>b<br>c<br>d<br>e<br>: ['),
        F.col("addr"),
        F.lit("] </div></div><div><p><span>"),
        F.col("price"),
        F.lit("</span><em>yuan</em></p></div></div>"),
    )
    pages = (
        df.groupBy("page")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("item", card.alias("h")))), lambda s: s["h"]), "\n").alias("html"))
        .select(
            F.concat(F.lit("u"), F.col("page").cast("string")).alias("url"),
            F.lit("card").alias("profile"),
            F.lit("s").alias("slug"),
            F.col("page").alias("page_no"),
            F.lit(1).alias("attempt"),
            F.lit(None).cast("string").alias("charset"),
            F.encode(F.concat(F.lit("<html><body>"), F.col("html"), F.lit("</body></html>")), "UTF-8").alias("body"),
        )
    )
    out = extract.extract_card_listings(extract.quarantine(parse_pages(pages))).collect()
    got = sorted((r.url, r.item_pos, r.addr, r.price) for r in out)
    want = sorted((f"u{p}", i, a.replace("&amp;", "&"), pr) for p, i, a, pr in listings)
    assert got == want


def test_pages_are_parsed_in_small_groups():
    bodies = [b"x" * 400, None, b"x" * 700, b"x" * 5000, b"", b"x" * 10]
    batch = pa.RecordBatch.from_pydict({"body": pa.array(bodies, pa.binary())})
    groups = [group.column("body").to_pylist() for group in page_groups([batch, batch.slice(0, 0)], most_bytes=1000)]
    assert groups == [bodies[:2], bodies[2:3], bodies[3:4], bodies[4:], []]
