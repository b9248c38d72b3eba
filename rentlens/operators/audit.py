"""Data-quality reports: why prices are dropped, unmatched districts,
repeated rows, undecodable pages, crawl coverage, and CSV file checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.price import NEGOTIABLE, PRICE_HI, PRICE_LO, is_valid_price, parse_price, price_class
from rentlens.functions.text import decode_utf8, is_utf8_charset, _decode_other
from rentlens.operators.crawl import frontier
from rentlens.operators.partitions import deal

REJECTION_CLASSES = ("null_price", "negotiable", "unparseable", "below", "above", "valid")


def price_rejection_report(
    listings_raw: DataFrame, lo: int = PRICE_LO, hi: int = PRICE_HI, sentinel: str = NEGOTIABLE
) -> DataFrame:
    """Per area (NULL included): rows, and how many fall in each price class."""
    cls = price_class("price", lo, hi, sentinel)
    counts = [F.count_if(F.col("cls") == c).alias(c) for c in REJECTION_CLASSES]
    return (
        listings_raw.select("area", cls.alias("cls"))
        .groupBy("area")
        .agg(F.count(F.lit(1)).alias("rows"), *counts)
        .select("area", "rows", *REJECTION_CLASSES)
    )


def unconfigured_areas(listings_raw: DataFrame, districts: DataFrame) -> DataFrame:
    """Area values matching no configured district of any profile, with the
    rows (and valid rows) they hold.  NULL area is one of them."""
    valid = is_valid_price(parse_price("price")).cast("int")
    rows = listings_raw.select("area", valid.alias("ok"))
    areas = rows.groupBy("area").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("ok"), F.lit(0)).cast("bigint").alias("valid_rows")
    )
    return areas.join(districts.select("area").distinct(), "area", "left_anti")


def repeated_listings(listings_raw: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) with more
    than one member, and their size."""
    cols = listings_raw.columns
    rows = deal(listings_raw, listings_raw.count(), *cols)
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def decodable(body: str = "body", charset: str = "charset", profile: str = "profile"):
    """Whether a body is valid text under its profile's rule (see
    ``rentlens.functions.text``)."""
    b, cs, prof = F.col(body), F.col(charset), F.col(profile)
    utf8_rule = (prof == "list") | is_utf8_charset(cs)
    other = _decode_other(F.when(~utf8_rule, b), F.when(~utf8_rule, F.lower(cs)))
    return F.when(utf8_rule, decode_utf8(b).isNotNull()).otherwise(other.isNotNull())


def charset_audit(first_pages: DataFrame) -> DataFrame:
    """Pages and undecodable pages per profile and declared charset."""
    return (
        first_pages.select("profile", "charset", decodable().alias("ok"))
        .groupBy("profile", "charset")
        .agg(F.count(F.lit(1)).alias("pages"), F.count_if(~F.col("ok")).alias("undecodable"))
    )


def district_coverage(checked: DataFrame, districts: DataFrame) -> DataFrame:
    """Per configured district: frontier pages fetched, rejected, accepted and
    pending, and the listings the accepted pages give.

    ``checked`` is the quarantined page table of both profiles (one row per
    URL with a 200).  A page gives one listing per card (card site) or per
    price block (list site)."""
    n_items = F.when(F.col("profile") == "list", F.size("prices")).otherwise(F.size("cards"))
    pages = checked.select(
        "url",
        F.col("accepted").cast("int").alias("acc"),
        F.when(F.col("accepted"), n_items).otherwise(0).alias("items"),
    )
    front = frontier(districts).select("profile", "pos", "url")
    per = (
        front.join(pages, "url", "left")
        .groupBy("profile", "pos")
        .agg(
            F.count("acc").alias("fetched"),
            F.coalesce(F.sum("acc"), F.lit(0)).alias("accepted"),
            F.coalesce(F.sum("items"), F.lit(0)).alias("listings"),
        )
    )
    z = F.lit(0)
    out = districts.select("profile", "pos", "area", "n_pages").join(per, ["profile", "pos"], "left")
    fetched = F.coalesce("fetched", z)
    accepted = F.coalesce("accepted", z)
    return out.select(
        "profile",
        "pos",
        "area",
        "n_pages",
        fetched.cast("bigint").alias("fetched"),
        (fetched - accepted).cast("bigint").alias("rejected"),
        accepted.cast("bigint").alias("accepted"),
        (F.col("n_pages") - fetched).cast("bigint").alias("pending"),
        F.coalesce("listings", z).cast("bigint").alias("listings"),
    )


def csv_file_audit(files: DataFrame) -> DataFrame:
    """Per file: BOM, records after the header, header repeats, NULL prices and valid prices.

    ``files`` has the files' records with their headers, in one or more rows per file
    (see ``rentlens.sources.csv_files.parse_files``)."""
    price = F.get("record", F.lit(2))
    rows = files.select("path", "bom", "header", F.explode_outer("records").alias("record"))
    found = F.col("record").isNotNull()
    return rows.groupBy("path").agg(
        F.bool_or("bom").alias("bom"),
        F.count_if(found).alias("records"),
        F.count_if(found & (F.col("record") == F.col("header"))).alias("header_repeats"),
        F.count_if(found & price.isNull()).alias("null_price"),
        F.count_if(found & is_valid_price(parse_price(price))).alias("valid_price"),
    )
