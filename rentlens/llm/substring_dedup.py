"""Repeated passages, found by level-wise doubling of word windows.

A passage of ``window`` words that occurs in two documents holds, at every
shorter length, a run of words that both documents pick as their marker: the run
with the smallest hash. So the search starts with short markers only. Markers
that repeat across documents are extended to twice their length, and those that do not
drop out. The last level compares the whole windows around what is left, by a
cryptographic digest of their words: hashes of markers may collide, which costs work but no words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rentlens._shipping import ship_by_value
from rentlens.llm.common import stored, text_slices, worker_state

FACTOR = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Powers:
    """Powers of ``FACTOR`` and of its inverse modulo 2**64, as far as texts need them."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, size: int) -> None:
        if size > len(self.up):
            size = max(1 << 20, 1 << (size - 1).bit_length())
            self.up = np.full(size, FACTOR, np.uint64)
            self.down = np.full(size, pow(FACTOR, -1, 1 << 64), np.uint64)
            self.up[0] = self.down[0] = 1
            np.multiply.accumulate(self.up, out=self.up)
            np.multiply.accumulate(self.down, out=self.down)


LETTERS = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


class WordRuns:
    """Hashes of the runs of consecutive words of one text, for any run length."""

    def __init__(self, words: list[bytes], powers: Powers):
        self.text = b" ".join(words) + b" "
        joined = np.frombuffer(self.text, np.uint8)
        powers.reach(len(joined))
        self.down = powers.down
        self.sums = np.r_[np.uint64(0), np.cumsum(LETTERS[joined] * powers.up[: len(joined)])]
        self.ends = np.flatnonzero(joined == 32) + 1
        self.starts = np.r_[0, self.ends[:-1]]

    def of(self, length: int) -> np.ndarray:
        first = self.starts[: len(self.starts) - length + 1]
        return _mix((self.sums[self.ends[length - 1 :]] - self.sums[first]) * self.down[first])

    def digests(self, places: np.ndarray, length: int) -> list[bytes]:
        """128-bit BLAKE2b of the runs of ``length`` words that start at ``places``."""
        cuts = zip(self.starts[places].tolist(), self.ends[places + length - 1].tolist())
        return [hashlib.blake2b(self.text[i:j], digest_size=16).digest() for i, j in cuts]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [split_words(t.as_py()) for t in batch.column(1)]
        digests = [hashlib.blake2b(b" ".join(w), digest_size=16).digest() for w in words]
        sizes = [len(w) for w in words]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64())], ["id", "digest", "n_words"]
        )


def _level(window: int, length: int, shorter: int):
    """Per text, the markers of ``length`` words, or whole windows with their places,
    of all windows whose marker of ``shorter`` words is still alive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = worker_state("powers", Powers)
        for batch in batches:
            for part in text_slices(batch, 1):
                ids, runs, places, digests = [], [], [], []
                for k, text in enumerate(part.column(1)):
                    words = split_words(text.as_py())
                    if len(words) < window:
                        continue
                    hashes = WordRuns(words, powers)
                    at = np.arange(len(words) - window + 1)
                    if shorter:
                        marks = sliding_minimum(hashes.of(shorter), window - shorter + 1)
                        at = np.flatnonzero(np.isin(marks.view(np.int64), part.column(2)[k].values.to_numpy()))
                    ids.append(part.column(0)[k].as_py())
                    if length < window:
                        found = sliding_minimum(hashes.of(length), window - length + 1)[at]
                        runs.append(np.unique(found).view(np.int64))
                    else:
                        digests.append(hashes.digests(at, window))
                        places.append(at.astype(np.int32))
                if length < window:
                    columns = [pa.array(runs, pa.list_(pa.int64()))]
                else:
                    columns = [pa.array(digests, pa.list_(pa.binary())), pa.array(places, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *columns], ["id", "runs", "places"][: 1 + len(columns)])

    return run


def whole_copies(texts: DataFrame, window: int) -> DataFrame:
    """Ids of the texts whose words are, all of them, those of a text with a smaller id."""
    digests = stored(texts.mapInArrow(_digest_batches, "id long, digest binary, n_words long"), "substring-dedup")
    digests = digests.where(F.col("n_words") >= window)
    first = digests.groupBy("digest").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    return stored(digests.join(first, "digest").where("id > low").select("id").distinct(), "substring-dedup")


def repeated_windows(texts: DataFrame, copies: DataFrame, window: int, shortest: int) -> DataFrame:
    """(id, places): starts of the windows that also start in a text with a smaller id.

    ``texts`` has the columns id and text. Texts in ``copies`` are left out:
    their windows all start in the text they copy.
    """
    lengths = [window]
    while lengths[0] > 1 and (half := (lengths[0] + 1) // 2) >= shortest:
        lengths.insert(0, half)
    shorter, searched = 0, texts
    for length in lengths:
        columns = "runs array<long>" if length < window else "runs array<binary>, places array<int>"
        found = searched.mapInArrow(_level(window, length, shorter), f"id long, {columns}")
        if not shorter:
            found = found.join(copies, "id", "left_anti")
        found = stored(found, "substring-dedup", "zstd")
        rows = found.select("id", F.explode("runs").alias("run"))
        repeated = rows.groupBy("run").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
        # read back, so that the joins below deal out both sides anew and can split a very common run
        repeated = stored(repeated.select("run", "low"), "substring-dedup")
        if length < window:
            alive = rows.join(repeated, "run", "left_semi").groupBy("id").agg(F.collect_list("run").alias("alive"))
            searched, shorter = texts.join(alive, "id"), length
    placed = found.select("id", F.inline(F.arrays_zip(F.col("runs").alias("run"), F.col("places").alias("place"))))
    later = placed.join(repeated, "run").where("id > low")
    return later.groupBy("id").agg(F.collect_list("place").alias("places"))


def _without(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                kept, counts, removed = [], [], []
                for text, places, copy in zip(*part.columns[1:]):
                    words = split_words(text.as_py())
                    counts.append(len(words))
                    if copy.is_valid:
                        words = []
                    elif places.is_valid:
                        starts = places.values.to_numpy()
                        starts = starts[starts + window <= len(words)]
                        edges = np.zeros(len(words) + 1, np.int64)
                        np.add.at(edges, starts, 1)
                        np.add.at(edges, starts + window, -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                    removed.append(counts[-1] - len(words))
                    kept.append(b" ".join(words).decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                    ["id", "kept_text", "n_words", "n_removed"],
                )

    return run


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shortest: int = 12, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: (id, kept_text, n_words, n_removed).

    Words are separated by ASCII white space. A word goes if it lies in
    ``window`` consecutive words that also occur, in this order, in a document
    with a smaller id; passages are compared as they stood before anything was removed. The
    words left are joined by one space. NULL, empty and shorter texts lose
    nothing. Rows with a NULL id are returned whole and not compared. Rows that
    repeat an id count as one document and are taken to have the same text.
    ``shortest`` is the least number of words a search level starts with.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    known = texts.where("id IS NOT NULL")
    copies = whole_copies(known, window)
    places = stored(repeated_windows(known, copies, window, shortest), "substring-dedup")
    changes = places.join(copies.withColumn("copy", F.lit(True)), "id", "full_outer")
    return texts.join(changes, "id", "left").mapInArrow(
        _without(window), "id long, kept_text string, n_words long, n_removed long"
    )


ship_by_value(__name__)
