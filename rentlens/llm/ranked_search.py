"""Exact ranked search of many queries at once, by a dual-tree search.

Queries and documents are vectors over the queries' terms. Both are put into
hierarchies whose nodes hold the largest value of every coordinate below them, so
the product of two nodes bounds the score of every query and document under
them. A pair of nodes is dropped when its bound is under the weakest k-th score
that the node's queries have so far. What is left is scored in full.

Scores are BM25 with rarer terms weighing more, in whole numbers, so that results
are the same on every machine.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from rentlens._shipping import ship_by_value
from rentlens.llm.common import stored, text_slices

# Letters and digits of ASCII, lower-cased, and every byte beyond it; all else parts terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_NO_ID = np.iinfo(np.int64).max


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of letters and digits, only A-Z lower-cased."""
    return (text or b"").translate(_TERM_BYTES).split()


def _vectors(vocabulary: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                lengths, terms, counts = [], [], []
                for text in part.column(1).to_pylist():
                    found = terms_of(text)
                    lengths.append(len(found))
                    own = Counter(map(vocabulary.get, found))
                    own.pop(None, None)
                    terms.append(list(own))
                    counts.append(list(own.values()))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(lengths, pa.int64()),
                        pa.array(terms, pa.list_(pa.int32())),
                        pa.array(counts, pa.list_(pa.int64())),
                    ],
                    ["id", "n_terms", "terms", "counts"],
                )

    return run


class Hierarchy:
    """Rows of a matrix in groups of ``fan``, these in groups again, up to one
    root. ``levels[0]`` is the matrix; a node's row holds the maxima of its rows below."""

    def __init__(self, rows: np.ndarray, fan: int):
        self.fan, self.levels = fan, [rows]
        while len(self.levels) < 2 or len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), fan), axis=0))

    def below(self, level: int, node: int) -> slice:
        """The node's children, as rows of the level below."""
        return slice(node * self.fan, min((node + 1) * self.fan, len(self.levels[level - 1])))

    def rows(self, level: int, node: int) -> slice:
        """The rows of the matrix under a node."""
        size = self.fan**level
        return slice(node * size, min((node + 1) * size, len(self.levels[0])))


class Ranking:
    """The ``k`` best documents of every query so far, equal scores by smaller id."""

    def __init__(self, queries: np.ndarray, k: int, fan: int = 8):
        self.tree, self.k = Hierarchy(queries, fan), k
        self.scores = np.zeros((len(queries), k), queries.dtype)
        self.ids = np.full((len(queries), k), _NO_ID)
        self.used = [[np.flatnonzero(node) for node in level] for level in self.tree.levels]
        self.scored = 0

    def add(self, ids: np.ndarray, impacts: np.ndarray, fan: int = 16) -> None:
        """Search one block of documents; ``impacts`` has a row per document."""
        documents = Hierarchy(impacts, fan)
        pairs = [(len(self.tree.levels) - 1, 0, len(documents.levels) - 1, 0, math.inf)]
        while pairs:
            query_level, query, level, node, bound = pairs.pop()
            members = self.tree.rows(query_level, query)
            if bound <= 0 or bound < self.scores[members, -1].min():
                continue
            if query_level == 1 and level == 1:
                self._score(members, self.used[1][query], documents.rows(1, node), ids, impacts)
                continue
            if level == 1 or query_level > level:
                next_queries = range(*self.tree.below(query_level, query).indices(len(self.tree.levels[query_level - 1])))
                found = [(query_level - 1, q, level, node) for q in next_queries]
                rows = documents.levels[level][node]
                bounds = [self._bound(query_level - 1, q, rows) for q in next_queries]
            else:
                below = documents.below(level, node)
                rows = documents.levels[level - 1][below]
                found = [(query_level, query, level - 1, below.start + i) for i in range(len(rows))]
                bounds = self._bound(query_level, query, rows)
            # the most promising pair is searched first, which raises the k-th scores early
            pairs += sorted(((*pair, b) for pair, b in zip(found, bounds)), key=lambda pair: pair[-1])

    def _bound(self, level: int, query: int, rows: np.ndarray):
        used = self.used[level][query]
        return rows[..., used].astype(self.scores.dtype) @ self.tree.levels[level][query, used]

    def _score(self, members: slice, used: np.ndarray, rows: slice, ids: np.ndarray, impacts: np.ndarray) -> None:
        queries = self.tree.levels[0][members][:, used]
        scores = queries @ impacts[rows][:, used].astype(queries.dtype).T
        self.scored += scores.size
        scores = np.concatenate([self.scores[members], scores], axis=1)
        found = np.concatenate([self.ids[members], np.broadcast_to(ids[rows], (len(queries), rows.stop - rows.start))], axis=1)
        best = np.lexsort((found, -scores), axis=1)[:, : self.k]
        self.scores[members] = np.take_along_axis(scores, best, 1)
        self.ids[members] = np.take_along_axis(found, best, 1)


def _search(places: np.ndarray, queries: np.ndarray, k: int, n_documents: int, n_terms: int):
    """Rank the documents of one task. Blocks are kept small enough that a dense
    matrix of documents by terms has at most 8 million cells."""
    width = queries.shape[1]
    block = max(16, 8_000_000 // width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(queries, k)
        for batch in batches:
            for first in range(0, batch.num_rows, block):
                part = batch.slice(first, block)
                lengths = part.column(1).to_numpy()
                terms, counts = part.column(2), part.column(3).flatten().to_numpy()
                row = np.repeat(np.arange(part.num_rows), terms.value_lengths().to_numpy())
                norm = 100 - 75 + 75 * lengths * n_documents // n_terms
                impacts = np.zeros((part.num_rows, width), np.float32)
                impacts[row, terms.flatten().to_numpy()] = 10**9 * counts // (1000 * counts + 8 * norm[row])
                # neighbours share their leading term, mostly a common word of their language
                order = np.lexsort((lengths, impacts.argmax(axis=1)))
                ids = part.column(0).fill_null(_NO_ID).to_numpy()
                ranking.add(ids[order], impacts[order])
        query, place = np.nonzero(ranking.scores > 0)
        ids = ranking.ids[query, place]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(places[query], pa.int64()),
                pa.array(ids, pa.int64(), mask=ids == _NO_ID),
                pa.array(ranking.scores[query, place].astype(np.int64)),
            ],
            ["place", "id", "score"],
        )

    return run


def _query_blocks(queries: DataFrame, most_terms: int) -> Iterator[list[tuple[int, Counter]]]:
    """(place, terms) of the queries that have any, in blocks of up to
    ``most_terms`` different terms or of one query."""
    block, seen = [], set()
    for place, text in queries.toLocalIterator():
        own = Counter(terms_of(text))
        if block and len(seen | own.keys()) > most_terms:
            yield block
            block, seen = [], set()
        if own:
            block.append((place, own))
            seen |= own.keys()
    if block:
        yield block


def _rank_block(docs: DataFrame, block: list[tuple[int, Counter]], k: int) -> DataFrame:
    vocabulary: dict[bytes, int] = {}
    for _, own in block:
        for term in own:
            vocabulary.setdefault(term, len(vocabulary))
    vectors = stored(
        docs.mapInArrow(_vectors(vocabulary), "id long, n_terms long, terms array<int>, counts array<long>"), "ranked-search"
    )
    n_documents, n_terms = vectors.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    # one row for each term of the block at most
    holders = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(vocabulary))]
    # queries that share their commonest term are neighbours
    block = sorted(block, key=lambda query: min((weights[vocabulary[t]], t) for t in query[1]))
    heaviest = max(sum(n * weights[vocabulary[t]] for t, n in own.items()) for _, own in block)
    # a term adds less than 10**6 times its weight, which doubles hold exactly up to 2**53
    queries = np.zeros((len(block), len(vocabulary)), np.float64 if heaviest * 10**6 < 2**53 else np.int64)
    for row, (_, own) in enumerate(block):
        for term, n in own.items():
            queries[row, vocabulary[term]] = n * weights[vocabulary[term]]
    places = np.array([place for place, _ in block])
    search = _search(places, queries, k, n_documents, n_terms or 1)
    return vectors.where("size(terms) > 0").mapInArrow(search, "place long, id long, score long")


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    query_col: str = "item_id",
    text_col: str = "text",
    most_terms: int = 8192,
) -> DataFrame:
    """The ``k`` best documents of every query: (query_id, rank, id, score).

    Only scores above 0 count, and equal scores rank by ascending id. NULL and
    empty texts have no terms: such documents are never found and such queries find
    nothing. A repeated document ranks once for each of its rows, one without an id
    after others of the same score. A repeated query gets its own rows. Very long texts are read whole. An empty table
    gives an empty result; other columns of both tables are not read.

    Queries are taken in blocks of up to ``most_terms`` different terms, and each
    block reads all documents once. Only a block of queries ever reaches the driver.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    asked = stored(
        queries.select(
            F.monotonically_increasing_id().alias("place"),
            F.col(query_col).alias("query_id"),
            F.col(text_col).cast("binary").alias("query_text"),
        ),
        "ranked-search-queries",
    )
    found = None
    for block in _query_blocks(asked.select("place", "query_text"), most_terms):
        ranked = _rank_block(rows, block, k)
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "place long, id long, score long")
    # every task returned its own best; the best of these are the best of all
    order = Window.partitionBy("place").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(asked, "place").select("query_id", F.col("rank").cast("int").alias("rank"), "id", "score")


ship_by_value(__name__)
