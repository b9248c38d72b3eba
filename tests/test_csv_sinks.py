"""CSV round trips in both dialects with odd values (made up for the test)."""

import os
import tempfile

from rentlens.sources.csv_files import append_csv, read_listing_csv, write_snapshot

ODD = [
    ('a "q", b', " 天心区 ", "1500"),
    ("line1\nline2", "x", None),
    ("", "y", " 1 "),
    ("cr\r\nlf", "z", " 1500"),
    (None, None, None),
    ("address", "area", "price"),
]


def _expected(rows, times=1):
    norm = [tuple(None if v == "" else v for v in r) for r in rows]
    return sorted(norm * times, key=repr)


def test_snapshot_round_trip_and_overwrite(spark):
    df = spark.createDataFrame(ODD, "addr string, area string, price string")
    out = os.path.join(tempfile.mkdtemp(prefix="rentlens-csv-"), "snap")
    write_snapshot(df, out)
    write_snapshot(df, out)
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert all(open(os.path.join(out, f), "rb").read().startswith(b"\xef\xbb\xbfaddr,area,price\n") for f in parts)
    back = read_listing_csv(spark, out).select("addr", "area", "price").collect()
    assert sorted((tuple(r) for r in back), key=repr) == _expected(ODD)


def test_append_twice_keeps_both_runs(spark):
    df = spark.createDataFrame(ODD, "addr string, area string, price string").coalesce(1)
    out = os.path.join(tempfile.mkdtemp(prefix="rentlens-csv-"), "app")
    append_csv(df, out)
    append_csv(df, out)
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(parts) == 2
    assert all(open(os.path.join(out, f), "rb").read().startswith(b"address,area,price\r\n") for f in parts)
    back = read_listing_csv(spark, out).select("addr", "area", "price").collect()
    assert sorted((tuple(r) for r in back), key=repr) == _expected(ODD, 2)
