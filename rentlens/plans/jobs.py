"""One function per report or dataset, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the stored tables (``districts``, ``responses``,
``listings_raw``) as parquet.  Every function returns a lazy DataFrame over
the whole tables; jobs with a sink write it under a fresh run folder of
``spark.checkpoint.dir`` before returning what they saved.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.address import clean_address as clean_address_col
from rentlens.functions.price import parse_price
from rentlens.functions.text import decode_body as decode_body_col
from rentlens.operators import audit, cleaning, crawl, extract, history, names, report, stats, trends
from rentlens.plans import ingest
from rentlens.session import run_dir
from rentlens.sources import tables
from rentlens.sources.csv_files import append_csv, listings_of_files, parse_files, read_listing_csv, write_snapshot

# --- listing cleaning -------------------------------------------------------


def drop_negotiable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_negotiable(tables.listings_raw(spark, tables_dir))


def cast_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    lr = tables.listings_raw(spark, tables_dir)
    return lr.select("price", parse_price("price").alias("price_int"))


def filter_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    lr = tables.listings_raw(spark, tables_dir).select("addr", "area", "price", "profile")
    return cleaning.filter_price_range(lr)


def filter_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.filter_districts(tables.listings_raw(spark, tables_dir), tables.districts(spark, tables_dir))


def project_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.project_listing(tables.listings_raw(spark, tables_dir))


def union_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    lr = tables.listings_raw(spark, tables_dir).select("addr", "area", "price", "profile")
    card = lr.where(F.col("profile") == "card")
    lst = lr.where(F.col("profile") == "list")
    return cleaning.union_listings(card, lst)


def clean_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    lr = tables.listings_raw(spark, tables_dir)
    return lr.select("addr", clean_address_col("addr").alias("clean"))


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean listing table partitioned by district (replacing the
    previous one in this run folder) and return it as stored."""
    clean = cleaning.clean_listings(tables.listings_raw(spark, tables_dir))
    path = os.path.join(run_dir(spark, "clean_listings"), "listings")
    # Partition by a copy of the area, as a folder name cannot tell an empty
    # text from NULL. The hint clusters districts and splits large ones by size.
    clean = clean.withColumn("district", F.col("area")).hint("rebalance", "district")
    clean.write.mode("overwrite").partitionBy("district").parquet(path)
    schema = "addr string, area string, price int, profile string, source_url string, item_pos int, crawled_at timestamp"
    return spark.read.schema(schema).parquet(path).select(
        "addr", "area", "price", "profile", "source_url", "item_pos", "crawled_at"
    )


# --- statistics ------------------------------------------------------------


def mean_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.mean_by_district(tables.listings_raw(spark, tables_dir))


def min_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.min_by_district(tables.listings_raw(spark, tables_dir))


def max_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.max_by_district(tables.listings_raw(spark, tables_dir))


def median_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.median_by_district(tables.listings_raw(spark, tables_dir), 0.5, 0.01)


def district_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, max, mean and exact median rent per configured card district."""
    return stats.district_summary(tables.listings_raw(spark, tables_dir), tables.districts(spark, tables_dir))


def district_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.district_summary(
        tables.listings_raw(spark, tables_dir), tables.districts(spark, tables_dir), rel_err=0.01
    )


def all_profiles_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.all_profiles_summary(tables.listings_raw(spark, tables_dir), tables.districts(spark, tables_dir))


def align_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.align_districts(tables.listings_raw(spark, tables_dir), tables.districts(spark, tables_dir))


def estate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.estate_summary(tables.listings_raw(spark, tables_dir), tables.districts(spark, tables_dir))


def top_estates_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.top_estates_by_district(tables.listings_raw(spark, tables_dir), tables.districts(spark, tables_dir))


def monthly_district_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.monthly_district_summary(tables.listings_raw(spark, tables_dir), tables.districts(spark, tables_dir))


def estate_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.estate_price_changes(tables.listings_raw(spark, tables_dir), tables.districts(spark, tables_dir))


def price_quantiles_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.price_quantiles_by_district(
        tables.listings_raw(spark, tables_dir), tables.districts(spark, tables_dir)
    )


def distinct_estates_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.distinct_estates_by_district(
        tables.listings_raw(spark, tables_dir), tables.districts(spark, tables_dir)
    )


def price_histogram_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.price_histogram_by_district(
        tables.listings_raw(spark, tables_dir), tables.districts(spark, tables_dir)
    )


# --- rents over time ------------------------------------------------------------


def rent_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.rent_cube(tables.listings_raw(spark, tables_dir), tables.districts(spark, tables_dir))


def price_drift_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.price_drift_alerts(tables.listings_raw(spark, tables_dir), tables.districts(spark, tables_dir))


def rent_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.rent_index(tables.listings_raw(spark, tables_dir), tables.districts(spark, tables_dir))


def rent_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rent quartiles of every span of months, from daily summaries stored first."""
    daily = trends.store_daily_sketches(spark, tables.listings_raw(spark, tables_dir), run_dir(spark, "rent_sketches"))
    return trends.rents_of_spans(daily, tables.districts(spark, tables_dir))


# --- listings over time -----------------------------------------------------------


def listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which listings were on offer from when to when, after one run per month."""
    return history.listing_history(spark, tables.listings_raw(spark, tables_dir), run_dir(spark, "listing_history"))


def listing_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings = tables.listings_raw(spark, tables_dir)
    stays = history.listing_history(spark, listings, run_dir(spark, "listing_lifetimes"))
    runs = listings.select("profile", stats.utc_month("crawled_at").alias("month")).distinct()
    return history.listing_lifetimes(stays, runs, tables.districts(spark, tables_dir))


def listing_page_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.fetch_as_of(tables.listings_raw(spark, tables_dir), tables.responses(spark, tables_dir))


def estate_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names.estate_name_matches(tables.listings_raw(spark, tables_dir), run_dir(spark, "estate_name_matches"))


# --- report tables -----------------------------------------------------------


def summary_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.summary_matrix(district_summary(spark, tables_dir))


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.chart_series(district_summary(spark, tables_dir))


def stack_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.stack_series(report.chart_series(district_summary(spark, tables_dir)))


# --- data quality -------------------------------------------------------------


def price_rejection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.price_rejection_report(tables.listings_raw(spark, tables_dir))


def unconfigured_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.unconfigured_areas(tables.listings_raw(spark, tables_dir), tables.districts(spark, tables_dir))


def repeated_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.repeated_listings(tables.listings_raw(spark, tables_dir))


# --- crawl --------------------------------------------------------------------


def frontier_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.frontier_path(tables.districts(spark, tables_dir))


def frontier_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.frontier_query(tables.districts(spark, tables_dir))


def first_ok_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.first_ok_response(tables.responses(spark, tables_dir))


def pending_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.pending_urls(tables.districts(spark, tables_dir), tables.responses(spark, tables_dir))


def tag_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.tag_district(tables.responses(spark, tables_dir), tables.districts(spark, tables_dir))


def fetch_status_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.fetch_status_by_district(tables.responses(spark, tables_dir), tables.districts(spark, tables_dir))


def most_retried_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.most_retried_urls(tables.responses(spark, tables_dir), 20)


def attempts_to_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.attempts_to_success(tables.responses(spark, tables_dir))


def crawl_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.crawl_sessions(tables.responses(spark, tables_dir))


def refetched_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.refetched_pages(tables.responses(spark, tables_dir))


def decode_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = tables.responses(spark, tables_dir).where(F.col("body").isNotNull())
    return r.select("url", "attempt", "charset", decode_body_col("body", "charset", "profile").alias("html"))


def scan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored page table: each URL's first 200 response, decoded."""
    pages = extract.first_ok_pages(tables.responses(spark, tables_dir))
    return pages.select(
        "url", "profile", "slug", "page_no", "attempt", decode_body_col("body", "charset", "profile").alias("html")
    )


def charset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.charset_audit(extract.first_ok_pages(tables.responses(spark, tables_dir)))


# --- pages to listings ------------------------------------------------------


def select_class_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = extract.page_facts(tables.responses(spark, tables_dir), "card", select=("div", "lp_wrap", True))
    return extract.select_class(facts)


def select_class_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = extract.page_facts(tables.responses(spark, tables_dir), "list", select=(None, "list-addr", False))
    return extract.select_class(facts)


def extract_card_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_card_listings(extract.page_facts(tables.responses(spark, tables_dir), "card"))


def extract_list_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.list_locations(extract.page_facts(tables.responses(spark, tables_dir), "list"))


def extract_list_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_list_prices(extract.page_facts(tables.responses(spark, tables_dir), "list"))


def compose_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.compose_locations(extract.page_facts(tables.responses(spark, tables_dir), "list"))


def zip_listing_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings of every page whose fields can be paired, also where a sub-area has no
    address text to belong to, for which ingest rejects the page."""
    pages = extract.page_facts(tables.responses(spark, tables_dir), "list").withColumn("stray_sub", F.lit(False))
    return extract.zip_listing_fields(extract.quarantine(pages))


def quarantine_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject every first 200 page; rejected URLs and reasons are
    written to ``<run>/rejects``."""
    out = run_dir(spark, "quarantine_pages")
    checked = ingest.parse_and_store(spark, tables.responses(spark, tables_dir), None, out)
    ingest.write_rejects(checked, out)
    return checked.select("url", "profile", "accepted", "reason")


def ingest_card_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_card_pages(
        spark,
        tables.responses(spark, tables_dir),
        tables.districts(spark, tables_dir),
        run_dir(spark, "ingest_card_pages"),
    )


def ingest_list_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_list_pages(spark, tables.responses(spark, tables_dir), run_dir(spark, "ingest_list_pages"))


def repeat_crawl_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly ingest runs on the same card and list stores."""
    responses, districts = tables.responses(spark, tables_dir), tables.districts(spark, tables_dir)
    return ingest.repeat_crawl_runs(spark, responses, districts, run_dir(spark, "repeat_crawl_runs"))


def listing_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed on each page between its good fetches."""
    responses, districts = tables.responses(spark, tables_dir), tables.districts(spark, tables_dir)
    return ingest.listing_change_log(spark, responses, districts, run_dir(spark, "listing_change_log"))


def district_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = extract.quarantine(extract.page_facts(tables.responses(spark, tables_dir)))
    return audit.district_coverage(checked, tables.districts(spark, tables_dir))


def rent_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card pages to the stacked chart series in one lazy plan: parse,
    quarantine, tag, summarise, reshape."""
    districts = tables.districts(spark, tables_dir)
    checked = extract.quarantine(extract.page_facts(tables.responses(spark, tables_dir), "card"))
    listings = extract.card_listings(checked, districts)
    summary = stats.district_summary(listings, districts)
    return report.stack_series(report.chart_series(summary))


def rent_per_square_metre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card pages to the rent per square metre of each configured card district."""
    districts = tables.districts(spark, tables_dir)
    checked = extract.quarantine(extract.page_facts(tables.responses(spark, tables_dir), "card"))
    return stats.rent_rates(extract.card_listings(checked, districts, more=("size",)), districts)


def rent_report_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List pages to the stacked chart series, districts read from the pages."""
    checked = extract.quarantine(extract.page_facts(tables.responses(spark, tables_dir), "list"))
    summary = stats.district_summary(
        extract.zip_listing_fields(checked), tables.districts(spark, tables_dir), profile="list"
    )
    return report.stack_series(report.chart_series(summary))


# --- CSV sinks ----------------------------------------------------------------


def sink_csv_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the listings as a card-dialect snapshot twice (the second
    replaces the first) and read the snapshot back."""
    path = os.path.join(run_dir(spark, "sink_csv_snapshot"), "snapshot")
    lr = tables.listings_raw(spark, tables_dir)
    write_snapshot(lr, path)
    write_snapshot(lr, path)
    return read_listing_csv(spark, path).select("addr", "area", "price")


def sink_csv_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the listings twice in the list dialect and read the target back
    (each part file's header is dropped on read)."""
    path = os.path.join(run_dir(spark, "sink_csv_append"), "appended")
    lr = tables.listings_raw(spark, tables_dir)
    append_csv(lr, path)
    append_csv(lr, path)
    return read_listing_csv(spark, path).select("addr", "area", "price")


# --- saved CSV files ----------------------------------------------------------


def scan_listings_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, addr, area, price) of every record of the saved listing CSV files."""
    return listings_of_files(tables.csv_dumps(spark, tables_dir))


def analyse_site_csv(spark: SparkSession, tables_dir: str, profile: str, rel_err: float = 0.0) -> DataFrame:
    """Four rent statistics per configured district of ``profile`` from the
    CSV files that the site's scraper saved under ``/landing/<profile>/``."""
    files = tables.csv_dumps(spark, tables_dir).where(F.col("path").startswith(f"/landing/{profile}/"))
    return stats.district_summary(listings_of_files(files), tables.districts(spark, tables_dir), profile, rel_err)


def analyse_listing_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card CSV files to the district summary, the median within 1% of its rank."""
    return analyse_site_csv(spark, tables_dir, "card", rel_err=0.01)


def analyse_list_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List CSV files, with their repeated headers, to the district summary."""
    return analyse_site_csv(spark, tables_dir, "list")


def analyse_each_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rent statistics of every file on its own, for each configured district in it."""
    rows = listings_of_files(tables.csv_dumps(spark, tables_dir)).where(F.col("area").isNotNull())
    per_file = stats.rent_stats(cleaning.filter_price_range(rows), ["path", "area"], count=True)
    conf = tables.districts(spark, tables_dir).select("profile", "pos", "area")
    return per_file.join(conf, "area").select(
        "path", "profile", "pos", "area", "listings", *stats.SUMMARY_COLUMNS
    )


def csv_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: BOM, records, repeated headers, NULL and valid prices."""
    return audit.csv_file_audit(parse_files(tables.csv_dumps(spark, tables_dir)))
