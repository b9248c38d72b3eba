"""Page ingest: fetched responses to listing rows, with quarantine.

Each job parses every page once, writes the parsed pages as a parquet table
in its run folder (this cuts the lineage: the Python stage never runs twice,
however many outputs are read from it), then derives

* the quarantine table: rejected page URLs with their reasons, and
* the listings, saved in the site's CSV dialect.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.operators import extract
from rentlens.operators.stats import utc_month
from rentlens.session import latest_version, new_version
from rentlens.sources.csv_files import append_csv, read_listing_csv, write_snapshot


def parse_and_store(spark: SparkSession, responses: DataFrame, profile: str | None, out_dir: str) -> DataFrame:
    """Parse each URL's first 200 page of ``profile`` once, apply the
    quarantine rules, and store the result; returns the stored table."""
    facts = extract.quarantine(extract.page_facts(responses, profile))
    path = os.path.join(out_dir, "pages")
    facts.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def write_rejects(checked: DataFrame, out_dir: str) -> DataFrame:
    rejects = checked.where(~checked.accepted).select("url", "profile", "slug", "page_no", "attempt", "reason")
    path = os.path.join(out_dir, "rejects")
    rejects.write.mode("errorifexists").parquet(path)
    return rejects


def ingest_card_pages(
    spark: SparkSession, responses: DataFrame, districts: DataFrame, out_dir: str
) -> DataFrame:
    """Card pages to (url, item_pos, addr, area, price).

    May run again and again on the same ``out_dir``: parsed pages and rejects
    of each run stay under ``runs``, and the snapshot in ``listings_csv`` is
    replaced by a new version (see ``card_store``)."""
    run = new_version(os.path.join(out_dir, "runs"))
    checked = parse_and_store(spark, responses, "card", run)
    write_rejects(checked, run)
    listings = extract.card_listings(checked, districts)
    write_snapshot(listings, new_version(os.path.join(out_dir, "listings_csv")))
    return listings


def card_store(spark: SparkSession, out_dir: str) -> DataFrame:
    """(addr, area, price) of the latest card snapshot in ``out_dir``."""
    path = latest_version(spark, os.path.join(out_dir, "listings_csv"))
    return read_listing_csv(spark, path).select("addr", "area", "price")


def ingest_list_pages(spark: SparkSession, responses: DataFrame, out_dir: str) -> DataFrame:
    """List pages to (url, item_pos, addr, area, price). Each run on the same
    ``out_dir`` appends its listings to ``listings_csv``."""
    run = new_version(os.path.join(out_dir, "runs"))
    checked = parse_and_store(spark, responses, "list", run)
    write_rejects(checked, run)
    listings = extract.zip_listing_fields(checked)
    append_csv(listings, os.path.join(out_dir, "listings_csv"))
    return listings


def repeat_crawl_runs(spark: SparkSession, responses: DataFrame, districts: DataFrame, out_dir: str) -> DataFrame:
    """One ingest run per UTC month of fetching, all on the same two stores;
    returns what both hold after the last run."""
    month = utc_month("fetched_at")
    card, lists = os.path.join(out_dir, "card"), os.path.join(out_dir, "list")
    months = [row[0] for row in responses.select(month.alias("month")).distinct().orderBy("month").collect()]
    for current in months:
        own = responses.where(month == F.lit(current))
        ingest_card_pages(spark, own, districts, card)
        ingest_list_pages(spark, own, lists)
    if not months:
        return spark.createDataFrame([], "profile string, addr string, area string, price string")
    appended = read_listing_csv(spark, os.path.join(lists, "listings_csv")).select("addr", "area", "price")
    stores = card_store(spark, card).withColumn("profile", F.lit("card")).unionByName(
        appended.withColumn("profile", F.lit("list"))
    )
    return stores.select("profile", "addr", "area", "price")


def listing_change_log(spark: SparkSession, responses: DataFrame, districts: DataFrame, out_dir: str) -> DataFrame:
    """Listings whose number of occurrences on a page differs between one good
    fetch and the next, with the counts before and after."""
    columns = ["url", "attempt", "fetched_at", *extract.PAGE_COLUMNS]
    fetches = responses.where("status = 200").select(*columns).dropDuplicates(["url", "attempt"])
    # a page is known by its URL, so each fetch gets one of its own
    own = fetches.withColumn("page", F.col("url")).withColumn("url", F.concat_ws(" ", "attempt", "url"))
    path = os.path.join(out_dir, "fetches")
    extract.quarantine(extract.parse_pages(own)).where("accepted").write.parquet(path)
    good = spark.read.parquet(path)
    order = Window.partitionBy("page").orderBy("attempt")
    chain = good.select(
        F.col("url").alias("fetch"),
        "page",
        "attempt",
        "fetched_at",
        F.lag("url").over(order).alias("earlier"),
    ).where("earlier IS NOT NULL")
    listing = ["addr", "area", "price"]
    found = extract.card_listings(good, districts).unionByName(extract.zip_listing_fields(good))
    counts = found.groupBy("url", *listing).agg(F.count("*").alias("n"))
    fetch = ["page", "attempt", "fetched_at"]
    zero = F.lit(0).cast("bigint")
    after = chain.join(counts, chain.fetch == counts.url).select(*fetch, *listing, zero.alias("before"), F.col("n").alias("after"))
    before = chain.join(counts, chain.earlier == counts.url).select(*fetch, *listing, F.col("n").alias("before"), zero.alias("after"))
    both = after.unionByName(before).groupBy(*fetch, *listing).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    return both.where("before != after").withColumnRenamed("page", "url")
