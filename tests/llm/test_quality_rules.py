"""Quality rules against plain counts, and made-up junk against made-up prose."""

import re
from collections import Counter

import numpy as np
import pytest

from rentlens.llm.quality_rules import quality_rules


def plain_facts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed,
    )


FACTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def test_counts_match_plain_ones(spark, docs):
    odd = ["a b a b a b", "a b c\na b c\n \n \n", "x\x85y z　# <b>", "a a a a", "a a", "1 2 3 4 1 2 3 9 2 3 4", " lead\ttail ", "a,b c|d\x0b\x0c"]
    rng = np.random.default_rng(5)
    odd += [" ".join(map(str, rng.integers(0, high, 90))) for high in (3, 6, 9, 30)]
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()] + [(50 + i, t) for i, t in enumerate(odd)]
    table = spark.createDataFrame([(*r, "", 0, 0) for r in rows], "doc_id long, text string, words string, row int, kept int")
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (4, None)], "doc_id long, quality int")
    found = quality_rules(table.repartition(3), labels).collect()
    expected = [(i, *plain_facts(t), not plain_facts(t)[-1]) for i, t in rows]
    assert sorted((tuple(r[c] for c in ("id", *FACTS, "kept")) for r in found), key=repr) == sorted(expected, key=repr)
    assert quality_rules(table.limit(0), labels).isEmpty()


@pytest.fixture(scope="module")
def mixed(spark):
    """Made-up prose of 300 words and junk of other words; a third of the prose is labelled."""
    rng = np.random.default_rng(7)

    def text(prefix):
        return " ".join(f"{prefix}{n}" for n in rng.integers(0, 300, 120))

    rows = [(i, text("w") if i % 4 else text("junk")) for i in range(600)]
    labels = [(i, int(i % 4 > 0)) for i in range(0, 600, 3)]
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")


def test_words_of_trusted_text_decide(mixed):
    kept = {r.id: r.kept for r in quality_rules(*mixed).collect()}
    assert not any(kept[i] for i in range(0, 600, 4))
    assert sum(kept[i] for i in range(600) if i % 4) >= 445


def test_no_python_in_the_plan(mixed):
    plan = quality_rules(*mixed)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_words_of_every_trusted_text_count(spark):
    # made-up texts, each trusted one with words of its own
    texts = [(i, " ".join(f"own{i}.{n}" for n in range(60)) if i < 12 else "other words " * 30) for i in range(24)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(12)], "doc_id long, quality int")
    assert sorted(r.id for r in quality_rules(docs, labels).where("score > 0").collect()) == list(range(12))
