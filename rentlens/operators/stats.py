"""Rent statistics per group in one aggregation.

Minimum, maximum, mean and median come from a single ``groupBy().agg()``:
one scan and one shuffle whatever the number of groups, with partial
aggregation on the map side so a district or estate holding a large share of
the rows is reduced before the shuffle.

The exact median is ``percentile_disc(0.5)``: the smallest price with at least
half of the group's prices at or below it (100, 200, 300, 400 give 200).  Its
state is a count per distinct price, and valid prices are integers in
50..40000, so the state is bounded no matter how many rows a group has.  The
approximate median is ``percentile_approx`` with accuracy ``1 / rel_err``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.price import PRICE_HI, PRICE_LO, valid_price_or_null
from rentlens.operators.cleaning import filter_price_range
from rentlens.operators.districts import of_profile

SUMMARY_COLUMNS = ("min_price", "max_price", "mean_price", "median_price")


def quantile(price: str, q: float = 0.5, rel_err: float = 0.0) -> Column:
    """An observed price at quantile ``q``: exact when ``rel_err`` is 0, else
    within ``rel_err * n`` ranks of it."""
    if rel_err == 0:
        return F.expr(f"percentile_disc({float(q)!r}) WITHIN GROUP (ORDER BY `{price}`)").cast("double")
    accuracy = int(math.ceil(1.0 / rel_err))
    return F.percentile_approx(price, q, accuracy).cast("double")


def rent_aggs(price: str = "price", rel_err: float = 0.0) -> list[Column]:
    return [
        F.min(price).cast("int").alias("min_price"),
        F.max(price).cast("int").alias("max_price"),
        F.avg(price).cast("double").alias("mean_price"),
        quantile(price, 0.5, rel_err).alias("median_price"),
    ]


def rent_stats(valid: DataFrame, keys, rel_err: float = 0.0, count: bool = False) -> DataFrame:
    """Four statistics of integer ``price`` per ``keys`` (plus ``listings``)."""
    aggs = ([F.count(F.lit(1)).alias("listings")] if count else []) + rent_aggs("price", rel_err)
    return valid.groupBy(*keys).agg(*aggs)


def summary_from_counts(counts: DataFrame, keys) -> DataFrame:
    """Four statistics per ``keys`` from (keys..., price, n) counts.

    The median is the smallest price whose running count reaches half of
    the group's total, the same value as ``percentile_disc(0.5)``."""
    w = Window.partitionBy(*keys).orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tot = Window.partitionBy(*keys)
    ranked = counts.select(
        *keys,
        "price",
        "n",
        F.sum("n").over(w).alias("cum"),
        F.sum("n").over(tot).alias("total"),
    )
    return ranked.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("listings"),
        F.min("price").cast("int").alias("min_price"),
        F.max("price").cast("int").alias("max_price"),
        (F.sum(F.col("price").cast("double") * F.col("n")) / F.sum("n")).alias("mean_price"),
        F.min(F.when(F.col("cum") * 2 >= F.col("total"), F.col("price"))).cast("double").alias("median_price"),
    )


def valid_by_area(listings_raw: DataFrame, lo: int = PRICE_LO, hi: int = PRICE_HI) -> DataFrame:
    """Valid listings with a non-NULL area, as (area, price int)."""
    rows = listings_raw.select("area", "price").where(F.col("area").isNotNull())
    return filter_price_range(rows, lo, hi)


def stat_by_district(listings_raw: DataFrame, agg: Column, name: str) -> DataFrame:
    """One statistic per distinct district name over all profiles."""
    return valid_by_area(listings_raw).groupBy("area").agg(agg.alias(name))


def min_by_district(listings_raw: DataFrame) -> DataFrame:
    return stat_by_district(listings_raw, F.min("price").cast("int"), "min_price")


def max_by_district(listings_raw: DataFrame) -> DataFrame:
    return stat_by_district(listings_raw, F.max("price").cast("int"), "max_price")


def mean_by_district(listings_raw: DataFrame) -> DataFrame:
    return stat_by_district(listings_raw, F.avg("price").cast("double"), "mean_price")


def median_by_district(listings_raw: DataFrame, p: float = 0.5, rel_err: float = 0.01) -> DataFrame:
    return stat_by_district(listings_raw, quantile("price", p, rel_err), "median_price")


def district_summary(
    listings_raw: DataFrame,
    districts: DataFrame,
    profile: str = "card",
    rel_err: float = 0.0,
    lo: int = PRICE_LO,
    hi: int = PRICE_HI,
) -> DataFrame:
    """(pos, area, min, max, mean, median) for every configured district of
    ``profile`` in display order; a district without valid prices gets NULLs."""
    conf = of_profile(districts, profile).select("pos", "area")
    # No row filter: invalid prices become NULL and the aggregates skip them,
    # so the price is parsed once per row.  A district with no valid price
    # gets NULL statistics either way.
    priced = listings_raw.select("area", valid_price_or_null("price", lo, hi).alias("price"))
    stats = rent_stats(priced, ["area"], rel_err)
    return conf.join(stats, "area", "left").select("pos", "area", *SUMMARY_COLUMNS).orderBy("pos")


def all_profiles_summary(listings_raw: DataFrame, districts: DataFrame, rel_err: float = 0.0) -> DataFrame:
    """The summary for every configured district of every profile, each
    listing matched on its own profile and exact area."""
    conf = districts.select("profile", "pos", "area")
    priced = listings_raw.select("profile", "area", valid_price_or_null("price").alias("price"))
    stats = rent_stats(priced, ["profile", "area"], rel_err)
    out = conf.join(stats, ["profile", "area"], "left").select("profile", "pos", "area", *SUMMARY_COLUMNS)
    return out.orderBy("profile", "pos")


def align_districts(listings_raw: DataFrame, districts: DataFrame, profile: str = "card") -> DataFrame:
    """Exactly one slot per configured district, in configured order, with its
    number of valid listings (0 when it has none)."""
    conf = of_profile(districts, profile).select("pos", "area")
    priced = listings_raw.select("area", valid_price_or_null("price").alias("price"))
    counts = priced.groupBy("area").agg(F.count("price").alias("listings"))
    out = conf.join(counts, "area", "left")
    return out.select("pos", "area", F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings")).orderBy("pos")


def configured_valid(listings_raw: DataFrame, districts: DataFrame, cols, profile: str = "card") -> DataFrame:
    """Valid listings of configured districts with ``pos`` attached.

    ``cols`` are the listing columns to keep."""
    conf = of_profile(districts, profile).select("pos", "area")
    priced = listings_raw.select("area", *cols, valid_price_or_null("price").alias("price"))
    return priced.join(conf, "area").where(F.col("price").isNotNull())


def estate_summary(listings_raw: DataFrame, districts: DataFrame, rel_err: float = 0.0) -> DataFrame:
    """Statistics per (district, estate address).  A dominant estate is one
    group among many; partial aggregation reduces it map-side."""
    rows = configured_valid(listings_raw.where(F.col("addr").isNotNull()), districts, ["addr"])
    return rent_stats(rows, ["pos", "area", "addr"], rel_err, count=True).select(
        "pos", "area", "addr", "listings", *SUMMARY_COLUMNS
    )


def top_estates_by_district(
    listings_raw: DataFrame, districts: DataFrame, k: int = 5, buckets: int = 64
) -> DataFrame:
    """The ``k`` addresses with most valid listings per district (ties by
    address).

    Counts are aggregated first, one row per (district, address).  Ranking
    then runs in two levels so no single task sorts every address of a large
    district: a top ``k`` per (district, address-hash bucket), then a final
    rank over those candidates (at most ``k * buckets`` per district).  The
    result is exact, since a district's top ``k`` is within the union of its
    buckets' top ``k``."""
    rows = configured_valid(listings_raw.where(F.col("addr").isNotNull()), districts, ["addr"])
    counts = rows.groupBy("pos", "area", "addr").agg(F.count(F.lit(1)).alias("listings"))
    order = [F.desc("listings"), F.asc("addr")]
    bucket = F.pmod(F.xxhash64("addr"), F.lit(buckets))
    local = Window.partitionBy("pos", "bucket").orderBy(*order)
    candidates = (
        counts.withColumn("bucket", bucket)
        .withColumn("r", F.row_number().over(local))
        .where(F.col("r") <= k)
        .drop("bucket", "r")
    )
    final = Window.partitionBy("pos").orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
    return ranked.select("pos", "area", F.col("rank").cast("int"), "addr", "listings")


def utc_month(ts: str) -> Column:
    """First day of the UTC calendar month of a timestamp, whatever the
    session time zone."""
    utc_wall = F.convert_timezone(None, F.lit("UTC"), F.col(ts))
    return F.trunc(F.to_date(utc_wall), "month")


def monthly_district_summary(listings_raw: DataFrame, districts: DataFrame, rel_err: float = 0.0) -> DataFrame:
    """Statistics per district and UTC calendar month of ``crawled_at``."""
    rows = configured_valid(listings_raw, districts, ["crawled_at"])
    rows = rows.withColumn("month", utc_month("crawled_at"))
    return rent_stats(rows, ["pos", "area", "month"], rel_err, count=True).select(
        "pos", "area", "month", "listings", *SUMMARY_COLUMNS
    )


def price_quantiles_by_district(
    listings_raw: DataFrame, districts: DataFrame, rel_err: float = 0.01, qs=None
) -> DataFrame:
    """Approximate deciles (by default) of each configured district with at
    least one valid price, one row per quantile."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)] if qs is None else list(qs)
    rows = configured_valid(listings_raw, districts, [])
    accuracy = int(math.ceil(1.0 / rel_err))
    per = rows.groupBy("pos", "area").agg(F.percentile_approx("price", qs, accuracy).alias("v"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return per.select(
        "pos", "area", F.arrays_zip(qarr.alias("q"), F.col("v").alias("price")).alias("z")
    ).select("pos", "area", F.inline("z")).select(
        "pos", "area", F.col("q").cast("double"), F.col("price").cast("double")
    )


def price_histogram_by_district(listings_raw: DataFrame, districts: DataFrame, width: int = 1000) -> DataFrame:
    """Valid listings per rent band of ``width`` yuan per district."""
    rows = configured_valid(listings_raw, districts, [])
    band = (F.floor(F.col("price") / F.lit(width)) * F.lit(width)).cast("int")
    return rows.groupBy("pos", "area", band.alias("band_lo")).agg(F.count(F.lit(1)).alias("listings"))


def distinct_estates_by_district(listings_raw: DataFrame, districts: DataFrame) -> DataFrame:
    """Distinct estate addresses with a valid rent per configured district; 0
    for a district without any. Repeats collapse before the pairs are counted."""
    conf = of_profile(districts, "card").select("pos", "area")
    priced = filter_price_range(listings_raw.select("area", "addr", "price").dropna(subset=["area", "addr"]))
    estates = priced.select("area", "addr").distinct().groupBy("area").agg(F.count("*").alias("estates"))
    out = conf.join(estates, "area", "left")
    return out.select("pos", "area", F.coalesce("estates", F.lit(0)).cast("bigint").alias("estates")).orderBy("pos")


def estate_price_changes(listings_raw: DataFrame, districts: DataFrame) -> DataFrame:
    """How each estate's median rent moves from one month with listings to the next.

    One row per district of either profile, exact address and UTC month of
    crawling. An estate's first month has no previous one to compare with."""
    rows = listings_raw.where(F.col("addr").isNotNull()).select("profile", "area", "addr", "price", "crawled_at")
    priced = filter_price_range(rows).withColumn("month", utc_month("crawled_at"))
    medians = priced.groupBy("profile", "area", "addr", "month").agg(quantile("price").alias("median_price"))
    months = Window.partitionBy("profile", "pos", "addr").orderBy("month")
    return (
        medians.join(districts.select("profile", "pos", "area"), ["profile", "area"])
        .withColumn("previous_month", F.lag("month").over(months))
        .withColumn("previous_median", F.lag("median_price").over(months))
        .withColumn("change", F.col("median_price") - F.col("previous_median"))
        .select(
            "profile", "pos", "area", "addr", "month", "median_price", "previous_month", "previous_median", "change"
        )
    )


def rent_rates(listings: DataFrame, districts: DataFrame, profile: str = "card") -> DataFrame:
    """Rent per square metre of every configured district of ``profile``, over its listings
    (area, price, size) with a valid price and a size above 0."""
    sized = filter_price_range(listings.where("size > 0").select("area", "price", "size"))
    rates = sized.select("area", (F.col("price") / F.col("size")).alias("rate")).groupBy("area").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.avg("rate").alias("mean_rate"),
        quantile("rate").alias("median_rate"),
    )
    found = of_profile(districts, profile).select("pos", "area").join(rates, "area", "left")
    return found.withColumn("listings", F.coalesce("listings", F.lit(0)).cast("bigint")).select(
        "pos", "area", "listings", "min_rate", "max_rate", "mean_rate", "median_rate"
    )
