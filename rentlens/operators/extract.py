"""Result pages to listing rows, and the rules that quarantine bad pages.

``page_facts`` runs the single Python parsing stage over each URL's first
successful response; everything after it is native Spark: ``posexplode`` of
the fact arrays, ``get`` for positional access, and the quarantine rules as
column expressions, so a page is either accepted whole or rejected whole with
a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.address import clean_address, compose_address
from rentlens.operators.crawl import first_ok
from rentlens.operators.districts import of_profile
from rentlens.operators.html_parse import parse_pages

PAGE_COLUMNS = ("profile", "slug", "page_no", "charset", "body")
# The text node of a card that holds its address (0-based: the sixth).
CARD_ADDR_NODE = 5
# A card's text node with the flat's size in square metres.
CARD_SIZE = r"^[ \t-\r]*([0-9]+(?:\.[0-9]+)?)㎡[ \t-\r]*\z"


def first_ok_pages(responses: DataFrame, profile: str | None = None) -> DataFrame:
    """(url, attempt, profile, slug, page_no, charset, body) of each URL's
    first status-200 response."""
    return first_ok(responses, PAGE_COLUMNS, profile)


def page_facts(responses: DataFrame, profile: str | None = None, select=None, **classes) -> DataFrame:
    """Parse every first successful page once; see ``parse_pages``."""
    return parse_pages(first_ok_pages(responses, profile), select=select, **classes)


def reject_reason(min_nodes: int = CARD_ADDR_NODE + 1) -> Column:
    """Why a parsed page is rejected, or NULL when it is accepted.

    Card pages: undecodable bytes, or a card without its address node or
    without price text.  List pages: undecodable bytes, text directly inside a
    location block, a sub-area without an address, a price block without ``b``, or fewer addresses or
    districts than prices.  A page with no cards or listings is accepted.
    """
    card = (
        F.when(F.exists("cards", lambda c: F.size(c["nodes"]) < min_nodes), F.lit("card without address node"))
        .when(F.exists("cards", lambda c: c["price"].isNull()), F.lit("card without price text"))
    )
    n_prices = F.size("prices")
    lst = (
        F.when(F.col("text_in_addr"), F.lit("text directly inside a location block"))
        .when(F.col("stray_sub"), F.lit("sub-area without an address"))
        .when(F.exists("prices", lambda p: ~p["has_b"]), F.lit("price block without b"))
        .when(F.col("n_addr") < n_prices, F.lit("fewer addresses than prices"))
        .when(F.col("n_area") < n_prices, F.lit("fewer districts than prices"))
    )
    return F.when(~F.col("html_ok"), F.lit("body is not valid text in its charset")).otherwise(
        F.when(F.col("profile") == "list", lst).otherwise(card)
    )


def quarantine(facts: DataFrame) -> DataFrame:
    """Add ``reason`` and ``accepted`` to parsed pages."""
    return facts.withColumn("reason", reject_reason()).withColumn("accepted", F.col("reason").isNull())


def quarantine_pages(facts: DataFrame) -> DataFrame:
    return quarantine(facts).select("url", "profile", "accepted", "reason")


def select_class(facts: DataFrame) -> DataFrame:
    """(url, item_pos, text) of the selector matches of decodable pages."""
    return facts.where("html_ok").select("url", F.posexplode("matches").alias("item_pos", "text")).select(
        "url", F.col("item_pos").cast("int"), "text"
    )


def card_items(facts: DataFrame) -> DataFrame:
    """Every card of every decodable card page, before quarantine:
    (url, slug, item_pos, addr, price, size) with the address cleaned. ``size`` is the
    number in the first text node that is one of square metres, or NULL."""
    cards = facts.where(F.col("html_ok") & (F.col("profile") == "card")).select(
        "url", "slug", F.posexplode("cards").alias("item_pos", "card")
    )
    size_node = F.get(F.filter("card.nodes", lambda node: node.rlike(CARD_SIZE)), F.lit(0))
    return cards.select(
        "url",
        "slug",
        F.col("item_pos").cast("int"),
        clean_address(F.get(F.col("card.nodes"), CARD_ADDR_NODE)).alias("addr"),
        F.col("card.price").alias("price"),
        F.regexp_extract(size_node, CARD_SIZE, 1).try_cast("double").alias("size"),
    )


def extract_card_listings(facts: DataFrame) -> DataFrame:
    return card_items(facts).select("url", "item_pos", "addr", "price")


def list_locations(facts: DataFrame) -> DataFrame:
    """(url, loc_pos, addr, area, sub, has_sub) of list pages that decode and
    have no text directly inside a location block."""
    ok = facts.where(F.col("html_ok") & (F.col("profile") == "list") & ~F.col("text_in_addr"))
    return ok.select("url", F.posexplode("locs").alias("loc_pos", "loc")).select(
        "url", F.col("loc_pos").cast("int"), "loc.addr", "loc.area", "loc.sub", "loc.has_sub"
    )


def extract_list_prices(facts: DataFrame) -> DataFrame:
    ok = facts.where(F.col("html_ok") & (F.col("profile") == "list"))
    return ok.select("url", F.posexplode("prices").alias("price_pos", "p")).select(
        "url", F.col("price_pos").cast("int"), "p.price", "p.has_b"
    )


def compose_locations(facts: DataFrame) -> DataFrame:
    """(url, loc_pos, full_addr): each location's address with its sub-area."""
    return list_locations(facts).select(
        "url", "loc_pos", compose_address("addr", "sub", "has_sub").alias("full_addr")
    )


def zip_listing_fields(checked: DataFrame) -> DataFrame:
    """Accepted list pages to listing rows: the i-th price with the i-th
    address and district.  Prices set the count; the quarantine rules have
    already rejected pages with too few addresses or districts."""
    ok = checked.where(F.col("accepted") & (F.col("profile") == "list"))
    rows = ok.select("url", "locs", F.posexplode("prices").alias("item_pos", "p"))
    loc = F.get(F.col("locs"), F.col("item_pos"))
    return rows.select(
        "url",
        F.col("item_pos").cast("int"),
        compose_address(loc["addr"], loc["sub"], loc["has_sub"]).alias("addr"),
        loc["area"].alias("area"),
        F.col("p.price").alias("price"),
    )


def card_listings(checked: DataFrame, districts: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Accepted card pages to listing rows tagged with the district of their
    slug: (url, item_pos, addr, area, price), and ``more`` columns of ``card_items``."""
    items = card_items(checked.where(F.col("accepted") & (F.col("profile") == "card")))
    conf = of_profile(districts, "card").select("slug", "area")
    return items.join(conf, "slug", "left").select("url", "item_pos", "addr", "area", "price", *more)
