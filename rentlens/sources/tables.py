"""Reading the stored tables of a crawl.

A table folder holds one parquet dataset per table (``districts``,
``responses``, ``listings_raw``, ``csv_dumps``).  Reads are lazy; Catalyst
prunes columns and pushes filters into the parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

DISTRICTS_SCHEMA = "profile string, pos int, slug string, area string, n_pages int"
RESPONSES_SCHEMA = (
    "url string, profile string, slug string, page_no int, attempt int, status int, "
    "fetched_at timestamp, charset string, body binary"
)
LISTINGS_SCHEMA = (
    "addr string, area string, price string, profile string, source_url string, "
    "item_pos int, crawled_at timestamp"
)
CSV_DUMPS_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"

SCHEMAS = {
    "districts": DISTRICTS_SCHEMA,
    "responses": RESPONSES_SCHEMA,
    "listings_raw": LISTINGS_SCHEMA,
    "csv_dumps": CSV_DUMPS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table, read with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "districts")


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "responses")


def listings_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings_raw")


def csv_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_dumps")
