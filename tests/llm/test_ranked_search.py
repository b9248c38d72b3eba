"""Ranked search against scores worked out for every pair, in whole numbers."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from rentlens.llm.ranked_search import Ranking, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, queries, k):
    """(query, rank, id, score) by scoring every query with every document."""
    bags = [(i, Counter(terms(t))) for i, t in docs]
    bags = [(i, b, b.total()) for i, b in bags if b]
    total = sum(n for _, _, n in bags)
    df = Counter(t for _, b, _ in bags for t in b)
    found = []
    for query, text in queries:
        scored = []
        for i, b, n in bags:
            m = 25 + 75 * n * len(bags) // total
            score = 0
            for t in terms(text):
                w = math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * df[t] + 1)))
                score += w * (10**9 * b[t] // (1000 * b[t] + 8 * m))
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        found += [(query, r, row[3], -row[0]) for r, row in enumerate(sorted(scored)[:k], 1)]
    return sorted(found, key=repr)


def made_up_texts(seed, n):
    rng = np.random.default_rng(seed)
    words = np.array([f"W{i}" if i % 3 else f"é{i}" for i in range(60)])
    return [(i, ", ".join(words[rng.zipf(1.3, rng.integers(1, 30)) % 60])) for i in range(n)]


@pytest.mark.parametrize("most_terms", [8192, 20])
def test_ranking_matches_all_pairs(spark, docs, most_terms):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()] + made_up_texts(1, 400)
    asked = [(1, "the quick DOG"), (2, None), (3, "!?"), (4, "word"), (4, "word"), (None, "café 日本語"), (5, "nowhere")]
    asked += [(100 + i, t) for i, t in made_up_texts(2, 12)]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, place int, score int").repartition(5)
    queries = spark.createDataFrame([(*r, 0) for r in asked], "item_id long, text string, id int")
    found = rank_documents(table, queries, k=5, most_terms=most_terms)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_ranking(rows, asked, 5)


def test_empty_tables(spark, docs):
    queries = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert rank_documents(docs.limit(0), queries).isEmpty() and rank_documents(docs, queries.limit(0)).isEmpty()


def test_search_leaves_out_hopeless_pairs():
    """Documents of two groups without a common term: no query is scored with the other group."""
    rng = np.random.default_rng(3)
    impacts = np.zeros((512, 40), np.float32)
    impacts[:256, :20], impacts[256:, 20:] = rng.integers(0, 99, (256, 20)), rng.integers(0, 99, (256, 20))
    queries = np.zeros((16, 40))
    queries[:8, :20], queries[8:, 20:] = rng.integers(0, 9, (8, 20)), rng.integers(0, 9, (8, 20))
    ranking = Ranking(queries, 3)
    ranking.add(np.arange(512), impacts)
    scores = queries @ impacts.T
    assert (ranking.scores == -np.sort(-scores, axis=1)[:, :3]).all()
    assert ranking.scored <= scores.size // 2
