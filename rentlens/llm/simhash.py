"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Fingerprints that differ in at most ``max_bits`` bits agree in at least one of
``max_bits + 1`` blocks of bits. This deals the work out: each distinct fingerprint goes once per
block to the bucket of the block's first bits, of which so many are used that a bucket holds
some hundreds of fingerprints. There they are sorted by Gray
rank, which puts similar bit patterns side by side, and grouped level by level.
An upper node keeps the bits all its members share; a search adds up the
differences on the way down and leaves a whole group as soon as they exceed the
limit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from rentlens._shipping import ship_by_value
from rentlens.llm.common import stored
from rentlens.llm.components import connected_components

LANES = np.uint64(0x0101010101010101)
FAN_OUT = 8


def shingle_hashes(text: str | None, shingle: int, seed: int) -> list[int]:
    """XXH64 of every run of ``shingle`` words, A-Z lower-cased; a shorter text is one run."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= shingle:
        return [xxhash.xxh64_intdigest(joined, seed)]
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps[: len(words) - shingle] + 1).tolist()]
    ends = [*gaps[shingle - 1 :].tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[i:j], seed) for i, j in zip(starts, ends)]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For consecutive groups of ``counts`` hashes, the bits set in over half of each group."""
    result = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return result
    sizes = counts[full]
    pieces = -(-sizes // 255)
    first = np.cumsum(pieces) - pieces
    inside = np.arange(pieces.sum()) - np.repeat(first, pieces)
    starts = np.repeat(np.cumsum(sizes) - sizes, pieces) + inside * 255
    votes = np.zeros(len(full), np.uint64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, starts)
        sums = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for byte in range(8):
            votes |= (2 * sums[:, byte] > sizes).astype(np.uint64) << np.uint64(8 * byte + bit)
    result[full] = votes
    return result


def _fingerprinter(shingle: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, hashes, counts, prints = 0, [], [], []
            for text in batch.column(1):
                own = shingle_hashes(text.as_py(), shingle, seed)
                hashes += own
                counts.append(len(own))
                done += 1
                if len(hashes) > 250_000 or done == batch.num_rows:
                    prints.append(majority_bits(np.array(hashes, np.uint64), np.array(counts)))
                    hashes, counts = [], []
            bits = np.concatenate(prints) if prints else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["id", "bits"])

    return run


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, seed: int = 42
) -> DataFrame:
    """(id, bits): the 64-bit SimHash of every document, zero for a text without words."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_fingerprinter(shingle, seed), "id long, bits long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each bit pattern in the Gray code sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchy over one task's distinct fingerprints, sorted by Gray rank.

    ``levels[0]`` are the fingerprints. A node of a higher level covers
    ``FAN_OUT`` nodes below: ``mask`` has the bits they all share and
    ``pattern`` their values. ``own`` is the part of the mask that the node's
    parent does not already share, so differences add up on the way down.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes), kind="stable")]
        patterns, masks = self.codes, np.full(len(codes), ~np.uint64(0))
        self.levels = [(patterns, masks)]
        while len(patterns) > FAN_OUT:
            starts = np.arange(0, len(patterns), FAN_OUT)
            ones = np.bitwise_and.reduceat(patterns & masks, starts)
            zeros = np.bitwise_and.reduceat(~patterns & masks, starts)
            patterns, masks = ones, ones | zeros
            self.levels.append((patterns, masks))
        self.own = []
        for depth, (_, mask) in enumerate(self.levels):
            above = self.levels[depth + 1][1] if depth + 1 < len(self.levels) else np.zeros(1, np.uint64)
            parent = np.arange(len(mask)) // FAN_OUT if depth + 1 < len(self.levels) else np.zeros(len(mask), int)
            self.own.append(mask & ~above[parent])

    def search(self, first: int, last: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (i, j), i < j, of positions within ``limit`` bits, for i in first..last-1."""
        top = len(self.levels) - 1
        width = len(self.levels[top][0])
        query = np.repeat(np.arange(first, last), width)
        node = np.tile(np.arange(width), last - first)
        spent = np.zeros(len(query), np.uint8)
        for depth in range(top, -1, -1):
            patterns = self.levels[depth][0]
            if depth < top:
                query, spent = np.repeat(query, FAN_OUT), np.repeat(spent, FAN_OUT)
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                inside = node < len(patterns)
                query, node, spent = query[inside], node[inside], spent[inside]
            later = (node + 1) * FAN_OUT**depth - 1 > query
            query, node, spent = query[later], node[later], spent[later]
            spent = spent + np.bitwise_count((self.codes[query] ^ patterns[node]) & self.own[depth][node])
            near = spent <= limit
            query, node, spent = query[near], node[near], spent[near]
        return query, node


def _smallest_reached(size: int, left: np.ndarray, right: np.ndarray, label: np.ndarray) -> np.ndarray:
    """``label`` after the links (left, right) have joined their groups."""
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        new = new[label]
        if np.array_equal(new, label):
            return label
        label = new


def _bucket_links(limit: int):
    """Join each bucket's fingerprints with a spanning set of links, not all pairs."""

    def link(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        index = GrayIndex(codes)
        label = np.arange(len(codes))
        step = 256
        for first in range(0, len(codes), step):
            left, right = index.search(first, min(first + step, len(codes)), limit)
            if len(left):
                label = _smallest_reached(len(codes), left, right, label)
        moved = np.flatnonzero(label != np.arange(len(codes)))
        return index.codes[moved], index.codes[label[moved]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [b for b in batches if b.num_rows]
        if not tables:
            return
        rows = pa.Table.from_batches(tables)
        keys = rows.column("key").to_numpy()
        codes = rows.column("bits").to_numpy().view(np.uint64)
        order = np.argsort(keys, kind="stable")
        keys, codes = keys[order], codes[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        left, right = [], []
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            a, b = link(codes[start : start + size])
            left.append(a)
            right.append(b)
        if left:
            ends = [pa.array(np.concatenate(side).view(np.int64)) for side in (left, right)]
            yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    return run


def block_keys(bits, blocks: int, width: int):
    """One key per block of bits: the block's number and its first ``width`` bits."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    return F.array(
        *(
            F.shiftrightunsigned(bits, low).bitwiseAND((1 << min(width, high - low)) - 1) * blocks + i
            for i, (low, high) in enumerate(zip(edges, edges[1:]))
        )
    )


def near_fingerprints(distinct: DataFrame, max_bits: int = 3, bucket: int = 256) -> DataFrame:
    """(a, b): links that join all fingerprints within ``max_bits`` bits of each other.

    ``distinct`` holds distinct 64-bit values in ``bits``. The links span the
    same groups as all close pairs would, in at most one row per value and block.
    ``bucket`` is about how many fingerprints one index holds; it changes the work, not the result.
    """
    width = max(1, math.ceil(math.log2(max(distinct.count(), 1) / bucket)))
    keyed = distinct.select("bits", F.explode(block_keys(F.col("bits"), max_bits + 1, width)).alias("key"))
    return keyed.repartition("key").mapInArrow(_bucket_links(max_bits), "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    max_bits: int = 3,
    seed: int = 42,
) -> DataFrame:
    """One row per document: (id, bits, component_id).

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints at most ``max_bits`` apart. NULL, empty and blank texts have
    fingerprint zero and are linked like any other. Rows with a NULL id get a
    component as well but never name one, unless it holds no other id. Repeated
    rows share a fingerprint and so a component.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle, seed), "simhash")
    distinct = stored(prints.groupBy("bits").agg(F.min("id").alias("low")), "simhash")
    groups = connected_components(near_fingerprints(distinct, max_bits))
    named = distinct.join(groups, distinct.bits == groups.node, "left").select(
        "bits", "low", F.coalesce("component", "bits").alias("component")
    )
    named = stored(named, "simhash")
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    return prints.join(named.join(lowest, "component").select("bits", "component_id"), "bits").select(
        "id", "bits", "component_id"
    )


ship_by_value(__name__)
