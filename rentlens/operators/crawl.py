"""The crawl as tables: URL frontier, first successful fetches, what is still
pending, and fetch-health reports over the response log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.urls import CARD_BASE, LIST_HEAD, LIST_TAIL, card_page_url, list_page_url
from rentlens.operators.districts import of_profile
from rentlens.operators.partitions import deal


def frontier(
    districts: DataFrame,
    profile: str | None = None,
    base: str = CARD_BASE,
    head: str = LIST_HEAD,
    tail: str = LIST_TAIL,
) -> DataFrame:
    """Every configured result page: (profile, pos, slug, page_no, url).
    Districts with no pages are dropped first (``sequence(1, 0)`` would count
    down)."""
    d = of_profile(districts, profile).where(F.col("n_pages") >= 1)
    pages = d.select(
        "profile", "pos", "slug", "area", F.explode(F.sequence(F.lit(1), F.col("n_pages"))).alias("page_no")
    )
    url = F.when(F.col("profile") == "list", list_page_url("slug", "page_no", head, tail)).otherwise(
        card_page_url("slug", "page_no", base)
    )
    return pages.withColumn("url", url)


def frontier_path(districts: DataFrame, base: str = CARD_BASE) -> DataFrame:
    return frontier(districts, "card", base=base).select("pos", "slug", "page_no", "url")


def frontier_query(districts: DataFrame, head: str = LIST_HEAD, tail: str = LIST_TAIL) -> DataFrame:
    return frontier(districts, "list", head=head, tail=tail).select("pos", "slug", "page_no", "url")


def ok_urls(responses: DataFrame) -> DataFrame:
    """Distinct URLs answered with status 200.  ``distinct`` aggregates
    map-side, so a URL fetched endlessly is reduced before the shuffle."""
    return responses.where(F.col("status") == 200).select("url").distinct()


def first_ok(responses: DataFrame, cols=("body",), profile: str | None = None) -> DataFrame:
    """Per URL, the status-200 row with the lowest attempt: (url, attempt, *cols).

    The lowest attempts are found without the page bodies, which then are looked up by
    URL and attempt. Bodies are thus never sorted, and those of a URL
    fetched without end are spread over many tasks. Copies of a row collapse."""
    ok = responses.where(F.col("status") == 200)
    if profile is not None:
        ok = ok.where(F.col("profile") == profile)
    lowest = ok.groupBy("url").agg(F.min("attempt").alias("attempt"))
    return ok.select("url", "attempt", *cols).join(lowest.hint("shuffle_hash"), ["url", "attempt"]).distinct()


def first_ok_response(responses: DataFrame) -> DataFrame:
    return first_ok(responses, ("body",))


def pending_urls(districts: DataFrame, responses: DataFrame) -> DataFrame:
    """Configured URLs without any status-200 response."""
    front = frontier(districts).select("profile", "slug", "page_no", "url")
    return front.join(ok_urls(responses), "url", "left_anti").select("profile", "slug", "page_no", "url")


def tag_district(responses: DataFrame, districts: DataFrame, profile: str = "card") -> DataFrame:
    """Each fetched page of ``profile`` with the district name of its slug."""
    pages = (
        responses.where((F.col("profile") == profile) & (F.col("status") == 200))
        .groupBy("url")
        .agg(F.first("slug").alias("slug"))
    )
    conf = of_profile(districts, profile).select("slug", "area")
    return pages.join(conf, "slug", "left").select("url", "slug", "area")


def fetch_status_by_district(responses: DataFrame, districts: DataFrame) -> DataFrame:
    """Attempts and distinct URLs per configured district and status."""
    conf = districts.select("profile", "slug", "pos", "area")
    tagged = responses.select("profile", "slug", "url", "status").join(conf, ["profile", "slug"])
    return tagged.groupBy("profile", "pos", "area", "status").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("url").alias("urls")
    )


def url_attempts(responses: DataFrame) -> DataFrame:
    """One row per (url, attempt); equal (url, attempt) rows are copies.
    The shuffle key includes the attempt, so a URL retried without end is
    spread over many tasks."""
    return responses.select("url", "profile", "attempt", "status").dropDuplicates(["url", "attempt"])


def most_retried_urls(responses: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` URLs with most distinct attempts (ties by URL)."""
    per = url_attempts(responses).groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == 200).alias("ok_attempts"),
        F.min(F.when(F.col("status") == 200, F.col("attempt"))).alias("first_ok"),
    )
    top = per.orderBy(F.desc("attempts"), F.asc("url")).limit(k)
    w = Window.orderBy(F.desc("attempts"), F.asc("url"))
    return top.coalesce(1).select(
        F.row_number().over(w).cast("int").alias("rank"), "url", "attempts", "ok_attempts", "first_ok"
    )


def attempts_to_success(responses: DataFrame) -> DataFrame:
    """How many URLs per profile first succeeded at each attempt (NULL: never)."""
    per = responses.groupBy("url").agg(
        F.first("profile").alias("profile"),
        F.min(F.when(F.col("status") == 200, F.col("attempt"))).alias("first_ok"),
    )
    return per.groupBy("profile", "first_ok").agg(F.count(F.lit(1)).alias("urls"))


def refetched_pages(responses: DataFrame) -> DataFrame:
    """URLs answered with 200 at two or more attempts, with the number of
    distinct bodies among them (compared by SHA-256 digest)."""
    ok = responses.where(F.col("status") == 200).select(
        "url", "attempt", F.sha2(F.col("body"), 256).alias("digest")
    ).dropDuplicates(["url", "attempt"])
    per = ok.groupBy("url").agg(
        F.count(F.lit(1)).alias("ok_fetches"),
        F.count_distinct("digest").alias("distinct_bodies"),
        F.min("attempt").alias("first_ok"),
        F.max("attempt").alias("last_ok"),
    )
    return per.where(F.col("ok_fetches") >= 2)


def crawl_sessions(responses: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bursts of fetching per site: a session ends when nothing is fetched for ``gap_minutes``.

    Fetches are first summed up per minute, so a site that is crawled all the time
    brings one row a minute to the step that looks for gaps."""
    attempts = responses.select("profile", "url", "attempt", "status", "fetched_at").dropDuplicates(["url", "attempt"])
    minutes = attempts.groupBy("profile", F.floor(F.unix_micros("fetched_at") / F.lit(60_000_000)).alias("minute")).agg(
        F.min("fetched_at").alias("first"),
        F.max("fetched_at").alias("last"),
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("status") == 200).alias("ok"),
    )
    order = Window.partitionBy("profile").orderBy("minute")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) > gap_minutes * 60_000_000
    numbered = minutes.withColumn("begins", F.coalesce(gap, F.lit(True)).cast("int")).withColumn("session", F.sum("begins").over(order))
    return numbered.groupBy("profile", F.col("session").cast("int").alias("session")).agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("fetches").alias("fetches"), F.sum("ok").alias("ok")
    )


def crawl_progress(districts: DataFrame, url_states: DataFrame) -> DataFrame:
    """Per configured district: pages fetched and pending, and attempts made.
    ``url_states`` has (url, attempts, ok), one row per URL."""
    front = frontier(districts).select("profile", "pos", "url")
    per = front.join(url_states, "url").groupBy("profile", "pos").agg(
        F.sum("ok").alias("fetched"), F.sum("attempts").alias("attempts")
    )
    fetched = F.coalesce("fetched", F.lit(0)).cast("bigint")
    conf = districts.select("profile", "pos", "area", "n_pages")
    return conf.join(per, ["profile", "pos"], "left").select(
        "profile",
        "pos",
        "area",
        "n_pages",
        fetched.alias("fetched"),
        (F.col("n_pages") - fetched).cast("bigint").alias("pending"),
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
    )


def fetch_as_of(listings_raw: DataFrame, responses: DataFrame) -> DataFrame:
    """Each listing with the good fetch of its page that was current when it was scraped.

    Moments and fetches are lined up per URL and day, so that a URL fetched very often is
    spread over many tasks. What was current when a day began is carried into it. Listings
    themselves only take part in the last join."""
    day = F.floor(F.unix_micros("at") / F.lit(86_400_000_000)).alias("day")
    fetches = responses.where("status = 200").select("url", "attempt", F.col("fetched_at").alias("at"))
    moments = listings_raw.select(F.col("source_url").alias("url"), F.col("crawled_at").alias("at"))
    n_events = fetches.count() + moments.count()
    fetches = deal(fetches, n_events, "url", "at").distinct()
    moments = deal(moments, n_events, "url", "at").distinct()
    fetch = F.struct("at", "attempt")
    events = fetches.select("url", "at", "attempt", day, fetch.alias("fetch")).unionByName(
        moments.select("url", "at", day), allowMissingColumns=True
    )
    earlier_days = Window.partitionBy("url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        events.groupBy("url", "day")
        .agg(F.max("fetch").alias("latest"))
        .select("url", "day", F.last("latest", ignorenulls=True).over(earlier_days).alias("fetch"))
        .where("fetch IS NOT NULL")
        .select("url", "fetch.at", "fetch.attempt", "day", "fetch")
    )
    # at the same time a fetch comes before the moment, and the highest attempt last
    so_far = Window.partitionBy("url", "day").orderBy("at", F.col("fetch").isNull(), "attempt")
    current = deal(events.unionByName(carried), n_events, "url", "day").withColumn(
        "current", F.last("fetch", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    )
    current = current.where("fetch IS NULL").select(
        F.col("url").alias("source_url"), F.col("at").alias("crawled_at"), "current.attempt", F.col("current.at").alias("fetched_at")
    )
    columns = ["addr", "area", "price", "profile", "source_url", "item_pos", "crawled_at"]
    listings = deal(listings_raw, n_events, "source_url", "crawled_at")
    return listings.join(current, ["source_url", "crawled_at"], "left").select(*columns, "attempt", "fetched_at")
