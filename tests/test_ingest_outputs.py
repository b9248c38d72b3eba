"""The ingest jobs write what they return: a quarantine table with a reason
per rejected page, and the listings as CSV in the site's dialect."""

import os
import tempfile

from pyspark.sql import functions as F

from rowbags import bag
from rentlens.operators import extract
from rentlens.plans import ingest
from rentlens.session import latest_version
from rentlens.sources import tables
from rentlens.sources.csv_files import read_listing_csv


def _blank_to_null(df):
    return df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in ("addr", "area", "price")])


def test_card_ingest_outputs(spark, data_root):
    sf = os.path.join(data_root, "odd")
    out = os.path.join(tempfile.mkdtemp(prefix="rentlens-ingest-"), "run")
    resp, dist = tables.responses(spark, sf), tables.districts(spark, sf)
    listings = ingest.ingest_card_pages(spark, resp, dist, out)
    checked = extract.quarantine(extract.page_facts(resp, "card"))
    rejects = spark.read.parquet(os.path.join(out, "runs", "*", "rejects"))
    assert rejects.where(F.col("reason").isNull()).count() == 0
    assert rejects.count() == checked.where(~F.col("accepted")).count()
    folder = latest_version(spark, os.path.join(out, "listings_csv")).removeprefix("file:")
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert files and all(
        open(os.path.join(folder, f), "rb").read().startswith(b"\xef\xbb\xbfaddr,area,price\n")
        for f in files
    )
    assert bag(ingest.card_store(spark, out).collect()) == bag(_blank_to_null(listings).collect())


def test_list_ingest_outputs(spark, data_root):
    sf = os.path.join(data_root, "odd")
    out = os.path.join(tempfile.mkdtemp(prefix="rentlens-ingest-"), "run")
    listings = ingest.ingest_list_pages(spark, tables.responses(spark, sf), out)
    folder = os.path.join(out, "listings_csv")
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert files and all(open(os.path.join(folder, f), "rb").read().startswith(b"address,area,price\r\n") for f in files)
    back = read_listing_csv(spark, folder).select("addr", "area", "price")
    assert bag(back.collect()) == bag(_blank_to_null(listings).collect())
    accepted = extract.quarantine(extract.page_facts(tables.responses(spark, sf), "list")).where("accepted")
    assert listings.count() == accepted.select(F.sum(F.size("prices"))).first()[0]
