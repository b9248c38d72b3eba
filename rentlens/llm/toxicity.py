"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Terms that mark toxic documents are learned from labelled texts and kept in a
trie. A Levenshtein automaton is run along the trie, so a word that is one edit
away from a term is found without listing its misspellings. The words around
each hit tell insults from quoted ones, and a logistic model turns the counts into a score.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rentlens._shipping import ship_by_value
from rentlens.llm.common import Memo, stored, worker_state

END = "$"
EXACT, STEM, FUZZY = 1, 2, 3
QUOTES = "\"“”„«»‘’'‹›"
EDGES = QUOTES + ".,;:!?()[]{}*#%&$…-_<>/\\"
STEM_LENGTHS = range(4, 9)
WINDOW = 6


def bare(word: str) -> str:
    return word.strip(EDGES)


def term_keys(text: str) -> set[str]:
    """Every word of a text, marked as complete, and its possible stems."""
    words = {bare(w) for w in set(text.lower().split())}
    keys = {w + END for w in words if w}
    return keys | {w[:n] for w in words for n in STEM_LENGTHS if len(w) > n}


class Lexicon:
    """Terms in a trie. Terms that end in ``END`` are whole words, others stems."""

    def __init__(self, terms: list[str]):
        self.trie: dict = {}
        for term in terms:
            node = self.trie
            for letter in term:
                node = node.setdefault(letter, {})
            if term[-1] != END:
                node[""] = {}
        whole = [t[:-1] for t in terms if t[-1] == END and len(t) > 4]
        self.heads, self.tails = {t[:2] for t in whole}, {t[-2:] for t in whole}
        self.kinds = Memo(self.kind)

    def kind(self, word: str) -> int:
        """How a word matches: 0, ``EXACT``, ``STEM`` or ``FUZZY`` (one edit from a whole word)."""
        word = bare(word)
        node = self.trie
        for letter in word:
            if "" in node:
                return STEM
            if not (node := node.get(letter)):
                break
        else:
            if END in node:
                return EXACT
            if "" in node:
                return STEM
        # one edit leaves the first or the last two letters of a term as they are
        if len(word) > 3 and (word[:2] in self.heads or word[-2:] in self.tails) and self.near(word):
            return FUZZY
        return 0

    def near(self, word: str) -> bool:
        """Run the automaton that accepts words within one edit of ``word`` along the trie.

        Bit i of ``same`` and ``edit`` says that i letters of the word are read
        with no edit or with one.
        """
        at: dict[str, int] = {}
        for i, letter in enumerate(word):
            at[letter] = at.get(letter, 0) | 1 << i
        last = 1 << len(word)
        stack = [(self.trie, 1, 2, 0)]
        while stack:
            node, same, edit, depth = stack.pop()
            for letter, child in node.items():
                if letter == END:
                    if depth > 3 and (same | edit) & last:
                        return True
                elif letter:
                    hit = at.get(letter, 0)
                    exact = (same & hit) << 1
                    # one letter replaced, one left out of the word, or one extra in it
                    one = (edit & hit) << 1 | same << 1 | same | exact << 1
                    if exact | one:
                        stack.append((child, exact, one, depth + 1))
        return False


def features(text: str, lexicon: Lexicon) -> list[float]:
    """Counts of direct, quoted and misspelled hits, how dense they are, and how closely they follow one another."""
    words = text.lower().split()
    kinds = lexicon.kinds
    hits = [(i, kind) for i, word in enumerate(words) if (kind := kinds[word])]
    if not hits:
        return [0.0] * 5
    direct = quoted = fuzzy = close = 0
    for n, (i, kind) in enumerate(hits):
        before, after = words[max(0, i - WINDOW) : i + 1], words[i : i + WINDOW + 1]
        if any(w[0] in QUOTES for w in before) and any(w.rstrip(".,;:!?")[-1:] in QUOTES for w in after if w.rstrip(".,;:!?")):
            quoted += 1
        elif kind == FUZZY:
            fuzzy += 1
        else:
            direct += 1
        close += n > 0 and i - hits[n - 1][0] <= WINDOW
    return [math.log1p(direct), math.log1p(quoted), math.log1p(fuzzy), math.log1p(close), direct / math.sqrt(len(words))]


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen, toxic = Counter(), Counter()
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            keys = term_keys(text or "")
            seen.update(keys)
            if label:
                toxic.update(keys)
        names = list(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([seen[t] for t in names]), pa.array([toxic[t] for t in names])],
            ["term", "seen", "toxic"],
        )


def learn_terms(labelled: DataFrame) -> list[str]:
    """Terms whose presence depends on the label more than chance over all terms would allow.

    All such terms are taken, words of any length among them, but for those that a stronger one covers.
    ``labelled`` is a bounded sample, which bounds their number.
    """
    n, n_toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not n_toxic or n_toxic == n:
        return []
    counts = labelled.mapInArrow(_term_counts, "term string, seen long, toxic long").groupBy("term").agg(
        F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")
    )
    rate = n_toxic / n

    def part(x, expected):
        return F.when(x > 0, x * F.log(x / expected)).otherwise(0.0)

    clean = F.col("seen") - F.col("toxic")
    evidence = 2 * (part(F.col("toxic"), F.col("seen") * rate) + part(clean, F.col("seen") * (1 - rate)))
    ranked = (
        counts.where((F.col("toxic") >= 3) & (F.col("toxic") > 3 * clean))
        .withColumn("evidence", evidence)
        .where(F.col("evidence") > 2 * math.log(100 * n))
        .orderBy(F.desc("evidence"), F.desc(F.length("term")), "term")
        .select("term")
    )
    chosen: dict[str, None] = {}
    heads: set[str] = set()
    for (term,) in ranked.collect():
        own = {term[:i] for i in range(1, len(term) + 1)}
        if term in heads or own & chosen.keys():
            continue
        chosen[term] = None
        heads |= own
    return list(chosen)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Weights of a logistic model, the bias first."""
    x = np.c_[np.ones(len(x)), x]
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-6, *[ridge] * (x.shape[1] - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + penalty, x.T @ (p - y) + penalty @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _scorer(terms: list[str], weights: list[float] | None):
    """Scores per text, or its features while ``weights`` are not known yet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"lexicon {zlib.crc32(' '.join(terms).encode())}"
        lexicon = worker_state(name, lambda: Lexicon(terms))
        for batch in batches:
            found = [features(t or "", lexicon) for t in batch.column(1).to_pylist()]
            if weights is None:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["key", "x"])
                continue
            x = np.array(found, float).reshape(len(found), 5)
            score = 1 / (1 + np.exp(-np.clip(weights[0] + x @ np.array(weights[1:]), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["key", "score"])

    return run


def train(labelled: DataFrame) -> tuple[list[str], list[float]]:
    """Terms and model weights from (text, label) rows; ``labelled`` is a bounded sample."""
    labelled = labelled.select("text", F.col("label").cast("long").alias("label"))
    terms = learn_terms(labelled)
    rows = labelled.select(F.col("label").alias("key"), "text").mapInArrow(
        _scorer(terms, None), "key long, x array<double>"
    )
    found = rows.groupBy("key", "x").count().collect()
    if not found:
        return terms, [-3.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    x = np.repeat([r.x for r in found], [r["count"] for r in found], axis=0)
    y = np.repeat([r.key for r in found], [r["count"] for r in found])
    return terms, fit_logistic(x, y).tolist()


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_labelled: int = 20_000,
) -> DataFrame:
    """One row per document: (id, score), from 0 to 1, higher for toxic texts.

    The model is fitted on at most ``max_labelled`` rows of ``labels``, chosen
    by a hash of their id. Rows with a NULL id or label are not used. NULL, empty and blank texts
    get the score of a text without any hit. Without usable labels every
    text gets the same low score. Texts are scored whole, however long; repeated rows are scored
    each, an empty table gives no rows, and other columns are ignored.
    """
    usable = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label")).dropna()
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    labelled = texts.join(F.broadcast(sample), "id").select("text", "label")
    terms, weights = train(stored(labelled, "toxicity"))
    return texts.mapInArrow(_scorer(terms, weights), "key long, score double").withColumnRenamed("key", "id")


ship_by_value(__name__)
