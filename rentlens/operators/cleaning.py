"""Listing-level projections and filters: the price rules and district match."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.price import NEGOTIABLE, PRICE_HI, PRICE_LO, is_valid_price, parse_price
from rentlens.operators.districts import keep_configured

LISTING_COLUMNS = ("addr", "area", "price")


def drop_negotiable(listings: DataFrame, sentinel: str = NEGOTIABLE) -> DataFrame:
    """Drop rows whose price is exactly the sentinel; NULL prices go too
    (three-valued logic of ``!=``)."""
    return listings.where(F.col("price") != F.lit(sentinel))


def cast_price(listings: DataFrame, src: str = "price", out: str = "price_int") -> DataFrame:
    """Add the integer value of the scraped price (see ``parse_price``)."""
    return listings.withColumn(out, parse_price(src))


def filter_price_range(
    listings: DataFrame, lo: int = PRICE_LO, hi: int = PRICE_HI, src: str = "price"
) -> DataFrame:
    """Replace ``price`` by its integer value and keep rows within [lo, hi].
    The range is tested after conversion, so '49.9' goes and '40000.9' stays."""
    return listings.withColumn(src, parse_price(src)).where(is_valid_price(src, lo, hi))


def clean_listings(listings: DataFrame, lo: int = PRICE_LO, hi: int = PRICE_HI) -> DataFrame:
    """Listings with a valid rent and an integer price, all other columns
    (lineage included) unchanged.  The negotiable word and NULL never parse,
    so the sentinel needs no separate test here."""
    return filter_price_range(listings, lo, hi)


def filter_districts(listings: DataFrame, districts: DataFrame, profile: str | None = "card") -> DataFrame:
    """Rows whose ``area`` equals a configured district name exactly."""
    return keep_configured(listings, districts, profile)


def project_listing(df: DataFrame) -> DataFrame:
    """Columns addr, area, price in that order; a source ``address`` column is
    renamed ``addr``; everything else is dropped."""
    addr = "address" if "address" in df.columns and "addr" not in df.columns else "addr"
    return df.select(F.col(addr).alias("addr"), "area", "price")


def union_listings(*batches: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), batches)
