"""Large tables get more tasks, not larger ones. All rows are made up."""

import datetime as dt

from rentlens.operators import audit, crawl, partitions
from rentlens.sources.tables import LISTINGS_SCHEMA, RESPONSES_SCHEMA

NOON = dt.datetime(2026, 3, 1, 12)


def listings(spark):
    rows = [("a", "b", "1", "card", f"u{i % 200}", 0, NOON) for i in range(400)]
    return spark.createDataFrame(rows, LISTINGS_SCHEMA)


def test_repeated_listings_spread_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)
    found = audit.repeated_listings(listings(spark))
    assert found.rdd.getNumPartitions() == 40
    assert sorted((r.source_url, r.copies) for r in found.collect()) == sorted((f"u{i}", 2) for i in range(200))


def test_fetches_as_of_spread_with_the_tables(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)
    days = [NOON - dt.timedelta(days=2), NOON + dt.timedelta(days=1)]
    fetches = [(f"u{i}", "card", "s", 1, n, 200, day, None, None) for i in range(100) for n, day in enumerate(days)]
    found = crawl.fetch_as_of(listings(spark), spark.createDataFrame(fetches, RESPONSES_SCHEMA))
    assert found.rdd.getNumPartitions() == 60
    expected = [(f"u{i % 200}", 0 if i % 200 < 100 else None) for i in range(400)]
    assert sorted(((r.source_url, r.attempt) for r in found.collect()), key=str) == sorted(expected, key=str)
