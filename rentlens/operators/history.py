"""Which listings were on offer from when to when, kept up to date run by run.

The history is a stored table of intervals. Each monthly run reads only the intervals
still open and its own listings, and adds a folder with the intervals that it closed and
those open after it. A run that is repeated adds a new version of its folder; runs after it must
then be repeated too.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.operators.stats import utc_month
from rentlens.session import complete_folders, new_version

LISTING = ("profile", "area", "addr", "price")
HISTORY_SCHEMA = "profile string, area string, addr string, price string, valid_from date, valid_to date"


def listings_by_run(listings_raw: DataFrame) -> DataFrame:
    """(month, *listing): the distinct listings of every run, by UTC month of crawling."""
    return listings_raw.select(utc_month("crawled_at").alias("month"), *LISTING).distinct()


def _runs(spark: SparkSession, store: str) -> dict[dt.date, str]:
    """The latest complete folder of every run, in order."""
    paths = complete_folders(spark, os.path.join(store, "run=*", "version=*"))
    return {dt.date.fromisoformat(path.split("/run=")[-1][:10]): path for path in paths}


def add_run(spark: SparkSession, listings: DataFrame, month: dt.date, store: str) -> None:
    """Bring the history in ``store`` up to date with the listings of one month.

    A site without any listing that month had no run, so its intervals stay open."""
    earlier = [path for run, path in _runs(spark, store).items() if run < month]
    reader = spark.read.schema(HISTORY_SCHEMA)
    before = reader.parquet(earlier[-1]) if earlier else spark.createDataFrame([], HISTORY_SCHEMA)
    now = listings.select(*LISTING, F.lit(month).alias("valid_from"), F.lit(True).alias("on_offer"))
    before = before.where("valid_to IS NULL").select(*LISTING, "valid_from", F.lit(False).alias("on_offer"))
    both = before.unionByName(now).groupBy(*LISTING).agg(
        F.min("valid_from").alias("valid_from"), F.max("on_offer").alias("on_offer")
    )
    ran = listings.select(F.col("profile").alias("ran")).distinct()
    ended = ~F.col("on_offer") & F.col("ran").isNotNull()
    intervals = both.join(ran, F.col("profile") == F.col("ran"), "left").withColumn("valid_to", F.when(ended, F.lit(month)))
    intervals.select(*LISTING, "valid_from", "valid_to").write.parquet(new_version(os.path.join(store, f"run={month}")))


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """Every interval; ``valid_to`` is NULL for listings still on offer."""
    runs = list(_runs(spark, store).values())
    if not runs:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    reader = spark.read.schema(HISTORY_SCHEMA)
    return reader.parquet(*runs).where("valid_to IS NOT NULL").unionByName(reader.parquet(runs[-1]).where("valid_to IS NULL"))


def listing_history(spark: SparkSession, listings_raw: DataFrame, store: str) -> DataFrame:
    """The history after one run per month of ``listings_raw``, stored in ``store``."""
    path = os.path.join(store, "listings")
    listings_by_run(listings_raw).write.partitionBy("month").parquet(path)
    by_run = spark.read.schema("profile string, area string, addr string, price string, month date").parquet(path)
    history = os.path.join(store, "history")
    for (month,) in by_run.select("month").distinct().orderBy("month").collect():
        add_run(spark, by_run.where(F.col("month") == F.lit(month)), month, history)
    return read_history(spark, history)


def listing_lifetimes(history: DataFrame, runs: DataFrame, districts: DataFrame) -> DataFrame:
    """How many runs listings stay on offer, per district, by the Kaplan-Meier estimate.

    ``runs`` has a row (profile, month) per run. A listing still open counts among those
    at risk for as long as it has been seen, and not as ended."""
    order = Window.partitionBy("profile").orderBy("month")
    numbered = runs.select("profile", "month", F.row_number().over(order).alias("number"))
    first = numbered.select("profile", F.col("month").alias("valid_from"), F.col("number").alias("first"))
    after = numbered.select("profile", F.col("month").alias("valid_to"), F.col("number").alias("after"))
    total = numbered.groupBy("profile").agg((F.max("number") + 1).alias("beyond"))
    # one row per interval's ends before runs are numbered, so the joins are small
    stays = history.groupBy("profile", "area", "valid_from", "valid_to").agg(F.count(F.lit(1)).alias("n"))
    stays = stays.join(first, ["profile", "valid_from"]).join(after, ["profile", "valid_to"], "left").join(total, "profile")
    length = (F.coalesce("after", "beyond") - F.col("first")).cast("bigint").alias("runs")
    stays = stays.join(districts.select("profile", "pos", "area"), ["profile", "area"])
    keys = ["profile", "pos", "area", length]
    counts = stays.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("valid_to").isNotNull(), F.col("n"))), F.lit(0)).alias("ended"),
        F.coalesce(F.sum(F.when(F.col("valid_to").isNull(), F.col("n"))), F.lit(0)).alias("still_open"),
    )
    district = Window.partitionBy("profile", "pos")
    at_risk = F.sum(F.col("ended") + F.col("still_open")).over(district.orderBy(F.desc("runs")))
    counts = counts.withColumn("at_risk", at_risk)
    staying = F.product(1 - F.col("ended") / F.col("at_risk")).over(district.orderBy("runs"))
    return counts.select("profile", "pos", "area", "runs", "at_risk", "ended", "still_open", staying.alias("staying"))
