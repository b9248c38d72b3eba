"""Name matches, sketches and the listing history against plain computations on
made-up listings."""

import datetime as dt
import itertools
import math
import re
import unicodedata
from collections import defaultdict

import numpy as np

from rentlens.operators import history, names, trends
from rentlens.sources.tables import DISTRICTS_SCHEMA, LISTINGS_SCHEMA


def listings(spark, rows):
    """``rows`` of (profile, area, addr, price, crawled_at) as a listings table."""
    return spark.createDataFrame([(a, r, p, s, "u", 0, t) for s, r, a, p, t in rows], LISTINGS_SCHEMA)


def plain_pieces(text):
    form = "".join(c for c in unicodedata.normalize("NFKC", text).casefold() if not re.match(r"\s", c) or c in "\x1c\x1d\x1e\x1f")
    return {form[i : i + 2] for i in range(len(form) - 1)} or ({form} - {""})


def test_name_matches_are_those_of_all_pairs(spark, tmp_path):
    rng = np.random.default_rng(11)
    day = dt.datetime(2026, 3, 1)
    odd = ["Sunny Court", "ＳＵＮＮＹ　ＣＯＵＲＴ", "sunny\tcourt ", "STRASSE 1", "Straße 1", "", " ", "a", "A", "a\x1cb", "ab", "aaaa", "aaa", None]
    long = "".join(map(chr, rng.integers(0x4E00, 0x5000, 3000)))
    addresses = odd + [long, long[:-200], long[400:]]
    addresses += ["".join(rng.choice(list("安海星河"), rng.integers(1, 16))) for _ in range(500)]
    rows = [("card" if i % 3 else "list", "东区" if i % 2 else None, a, None, day) for i, a in enumerate(addresses)]
    rows += [("card", "西区", a, "1", day) for a in addresses] * 2
    expected = []
    groups = defaultdict(set)
    for profile, area, addr, _, _ in rows:
        if area is not None and addr is not None:
            groups[profile, area].add(addr)
    for (profile, area), own in groups.items():
        sets = [(a, plain_pieces(a)) for a in sorted(own)]
        for (a, x), (b, y) in itertools.combinations([(a, p) for a, p in sets if p], 2):
            if 5 * len(x & y) >= 4 * len(x | y):
                expected.append((profile, area, a, b, len(x & y) / len(x | y)))
    found = [tuple(r) for r in names.estate_name_matches(listings(spark, rows), str(tmp_path)).collect()]
    assert sorted(found) == sorted(expected) and len(found) > 100


def test_quantiles_of_spans_keep_their_rank(spark, tmp_path):
    rng = np.random.default_rng(12)
    rows = [
        ("card", "东区", "a", str(p), dt.datetime(2026, int(m), int(d), 23))
        for p, m, d in zip(rng.lognormal(8, 0.6, 20_000).astype(int), rng.integers(1, 5, 20_000), rng.integers(1, 29, 20_000))
    ] + [("card", "西区", "a", "70", dt.datetime(2026, 2, 1)), ("card", "西区", "a", "x", dt.datetime(2026, 3, 1))]
    districts = spark.createDataFrame([("card", 0, "e", "东区", 1), ("card", 1, "w", "西区", 1), ("card", 2, "n", "北区", 1)], DISTRICTS_SCHEMA)
    daily = trends.store_daily_sketches(spark, listings(spark, rows), str(tmp_path))
    found = trends.rents_of_spans(daily, districts).collect()
    assert len(found) == 3 * 10 + 3
    for r in found:
        prices = [
            int(p) for _, area, _, p, t in rows if area == r.area and p != "x" and 50 <= int(p) <= 40000
            and r.from_month <= t.date().replace(day=1) <= r.to_month
        ]
        n = len(prices)
        assert r.listings == n and r.price in prices
        assert sum(p < r.price for p in prices) + 1 <= math.ceil((r.q + 0.01) * n)
        assert sum(p <= r.price for p in prices) >= math.floor((r.q - 0.01) * n)


def test_history_follows_runs_of_each_site(spark, tmp_path):
    jan, feb, mar, apr = (dt.datetime(2026, m, 3) for m in range(1, 5))
    rows = [("card", "东区", "a", "100", t) for t in (jan, mar, apr)] + [("card", None, None, None, t) for t in (jan, jan)]
    rows += [("list", "东区", "a", "100", t) for t in (jan, feb, apr)] + [("list", "东区", "b", "100", t) for t in (jan, apr)]
    found = history.listing_history(spark, listings(spark, rows), str(tmp_path))
    day = lambda t: t.date().replace(day=1)
    expected = {
        ("card", "东区", "a", "100", day(jan), None),  # no card run in February
        ("card", None, None, None, day(jan), day(mar)),
        ("list", "东区", "a", "100", day(jan), None),
        ("list", "东区", "b", "100", day(jan), day(feb)),
        ("list", "东区", "b", "100", day(apr), None),
    }
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
    # a run that is repeated changes nothing
    again = listings(spark, [r for r in rows if r[4] == apr])
    history.add_run(spark, history.listings_by_run(again), day(apr), str(tmp_path / "history"))
    stored = history.read_history(spark, str(tmp_path / "history"))
    assert {tuple(r) for r in stored.collect()} == expected and stored.count() == len(expected)


def test_tables_without_listings(spark, tmp_path):
    none = listings(spark, [])
    districts = spark.createDataFrame([("card", 0, "e", "东区", 1)], DISTRICTS_SCHEMA)
    assert names.estate_name_matches(none, str(tmp_path / "n")).isEmpty()
    assert history.listing_history(spark, none, str(tmp_path / "h")).isEmpty()
    for job in (trends.rent_cube, trends.rent_index, trends.price_drift_alerts):
        assert job(none, districts).isEmpty()

