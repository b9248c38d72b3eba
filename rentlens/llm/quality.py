"""Document quality as perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model over runs of four
characters. It has no fixed alphabet or size and stays spread over the cluster:
documents are gathered in compressed blocks, each block asks once for every run that
it holds, and joins with the count tables answer. Blocks are bucketed, so these joins
move counts and probabilities but no text. Documents whose perplexity lies above
their language's limit are rejected.

A character is a UTF-16 unit, so that a run of four fits a long; characters beyond the
basic plane count as two.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from rentlens._shipping import ship_by_value
from rentlens.llm.common import stored, text_slices
from rentlens.session import run_dir

ORDER = 4
PIECE = 1 << 20
BLOCK = "block long, ids array<long>, langs array<string>, sizes array<long>, frames array<binary>"


def _blocks(most_bytes: int):
    """Gather documents in blocks of about ``most_bytes`` bytes of text, or one longer document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        pack = zstandard.ZstdCompressor(3).compress
        ids, langs, sizes, frames, held = [], [], [], [], 0

        def block() -> pa.RecordBatch:
            columns = [pa.array([number]), *(pa.array([c], pa.list_(t)) for c, t in (
                (ids, pa.int64()), (langs, pa.string()), (sizes, pa.int64()), (frames, pa.binary())))]
            return pa.RecordBatch.from_arrays(columns, ["block", "ids", "langs", "sizes", "frames"])

        for batch in batches:
            for part in text_slices(batch, 2):
                texts = [(t or "").replace("\0", " ") for t in part.column(2).to_pylist()]
                raw = "".join(["\0" * (ORDER - 1) + t for t in texts]).encode()
                if held and held + len(raw) > most_bytes:
                    yield block()
                    number += 1
                    ids, langs, sizes, frames, held = [], [], [], [], 0
                ids += part.column(0).to_pylist()
                langs += part.column(1).to_pylist()
                sizes += [len(t) if t.isascii() else len(t.encode("utf-16-le")) // 2 for t in texts]
                frames.append(pack(raw))
                held += len(raw)
        if ids:
            yield block()

    return run


def _runs(frames: list[bytes], sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The run of characters that ends at each character of a block, and the
    position of its document in the block, piece by piece."""
    ends = np.cumsum(sizes + ORDER - 1)
    done = 0
    for frame in frames:
        units = np.frombuffer(zstandard.decompress(frame).decode().encode("utf-16-le"), "<u2")
        for first in range(ORDER - 1, len(units), PIECE):
            piece = units[first - ORDER + 1 : first + PIECE].astype(np.uint64)
            runs = piece[ORDER - 1 :].copy()
            for back in range(1, ORDER):
                runs |= piece[ORDER - 1 - back : len(piece) - back] << np.uint64(16 * back)
            last = done + first + len(runs)
            inside = np.clip(ends, done + first, last)
            owners = np.repeat(np.arange(len(ends)), np.diff(inside, prepend=done + first))
            real = piece[ORDER - 1 :] != 0
            yield runs[real].view(np.int64), owners[real]
        done += len(units)


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's distinct runs, and how often its trusted documents hold them."""
    for batch in batches:
        for row in range(batch.num_rows):
            block, sizes, frames, positions = (batch.column(c)[row].as_py() for c in range(4))
            trusted = np.zeros(len(sizes), bool)
            trusted[positions or []] = True
            found, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for runs, owners in _runs(frames, np.array(sizes)):
                known = trusted[owners]
                for part, weight in ((runs[known], 1), (runs[~known], 0)):
                    part.sort()
                    starts = np.flatnonzero(np.diff(part, prepend=part[:1] - 1))
                    found.append(part[starts])
                    counts.append(np.diff(starts, append=len(part)) * weight)
            runs, where = np.unique(np.concatenate(found), return_inverse=True)
            n = np.bincount(where, np.concatenate(counts), len(runs)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(runs), block)), pa.array(runs), pa.array(n)], ["block", "run", "n"])


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean loss per character of each document, from its block's answers."""
    for batch in batches:
        for row in range(batch.num_rows):
            ids, langs, sizes, frames = (batch.column(c)[row].as_py() for c in range(4))
            sizes, answers = np.array(sizes), batch.column(4)[row].values
            loss = np.zeros(len(sizes))
            if answers is not None:
                known, values = (answers.field(c).to_numpy(zero_copy_only=False) for c in range(2))
                order = np.argsort(known)
                known, values = known[order], values[order]
                for runs, owners in _runs(frames, sizes):
                    loss += np.bincount(owners, values[np.searchsorted(known, runs)], len(sizes))
            loss /= np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(langs, pa.string()), pa.array(loss)], ["id", "lang", "loss"])


def discounts(counts: DataFrame) -> tuple[list[float], int]:
    """Modified Kneser-Ney discounts for counts of one, two, and three or more, and the number of counts."""
    kinds = {r.k: r.rows for r in counts.groupBy(F.least("n", F.lit(5)).alias("k")).agg(F.count("*").alias("rows")).collect()}
    n1, n2, n3, n4 = (kinds.get(k, 0) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    steps = [k - (k + 1) * y * b / a if a and b else k * 0.5 for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return [min(max(d, 0.1), k - 0.05) for k, d in zip((1, 2, 3), steps)], sum(kinds.values())


def kneser_ney(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """(run, loss): minus the log-probability of the last character of each run after the others.

    ``counts`` has (run, n) of the trusted text. The highest order uses counts,
    lower orders the number of distinct characters that come before. Each order
    gives what its discounts hold back to the next lower one, the lowest to all
    characters alike. Tables keyed by a single character have at most 65,536
    rows and are broadcast.
    """
    levels = [counts]
    for length in range(ORDER - 1, 0, -1):
        shorter = F.col("run").bitwiseAND(F.lit((1 << 16 * length) - 1))
        levels.append(levels[-1].groupBy(shorter.alias("run")).agg(F.count("*").alias("n")))
    found = runs
    for length, level in enumerate(reversed(levels), 1):
        (d1, d2, d3), size = discounts(level)
        if length == 1:
            found = found.withColumn("p", F.lit(1.0 / (size + 1)))
        held = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        ends = level.select(F.col("run").alias("end"), (F.col("n") - held).alias("own"))
        before = level.groupBy(F.shiftrightunsigned("run", 16).alias("before")).agg(
            F.sum("n").alias("all"), F.sum(held).alias("rest")
        )
        end = F.col("run") if length == ORDER else F.col("run").bitwiseAND(F.lit((1 << 16 * length) - 1))
        found = (
            found.withColumn("key", end)
            .join(F.broadcast(ends) if length == 1 else ends, F.col("key") == F.col("end"), "left")
            .withColumn("context", F.shiftrightunsigned("key", 16))
            .join(F.broadcast(before) if length <= 2 else before, F.col("context") == F.col("before"), "left")
            .select("run", F.coalesce((F.coalesce("own", F.lit(0.0)) + F.col("rest") * F.col("p")) / F.col("all"), "p").alias("p"))
        )
    return found.select("run", (-F.log("p")).cast("float").alias("loss"))


def document_losses(texts: DataFrame, trusted: DataFrame, block_bytes: int = 16_000_000) -> DataFrame:
    """(id, lang, loss) of every row of ``texts`` (id, lang, text) under a model of the ``trusted`` ids' texts."""
    spark = texts.sparkSession
    name = f"quality_blocks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = texts.mapInArrow(_blocks(block_bytes), BLOCK).write.bucketBy(buckets, "block")
    writer.option("path", run_dir(spark, "quality-blocks")).option("compression", "none").format("parquet").saveAsTable(name)
    try:
        blocks = spark.table(name)
        members = blocks.select("block", F.posexplode("ids").alias("position", "id")).join(trusted, "id", "left_semi")
        members = members.groupBy("block").agg(F.collect_list("position").alias("positions"))
        runs = stored(
            blocks.join(members, "block", "left")
            .select("block", "sizes", "frames", "positions")
            .mapInArrow(_count_runs, "block long, run long, n long"),
            "quality",
        )
        totals = stored(runs.groupBy("run").agg(F.sum("n").alias("n")), "quality")
        losses = kneser_ney(totals.select("run"), totals.where("n > 0"))
        answers = runs.select("block", "run").join(losses, "run").groupBy("block")
        answers = answers.agg(F.collect_list(F.struct("run", "loss")).alias("answers"))
        scored = blocks.join(answers, "block", "left").select("ids", "langs", "sizes", "frames", "answers")
        return stored(scored.mapInArrow(_score, "id long, lang string, loss double"), "quality")
    finally:
        spark.sql(f"DROP TABLE {name}")


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    quality_col: str = "quality",
    quantile: float = 0.99,
    spread: float = 2.0,
) -> DataFrame:
    """One row per document: (id, lang, perplexity, limit, kept).

    Documents that ``labels`` marks with quality 1 are trusted. Half of them, chosen by a
    hash of the id, train the model. The other half, which the model has not seen,
    set each language's limit: above their median by ``spread`` times the distance
    from there to their ``quantile``, in log perplexity, so that clean text is
    hardly ever rejected. Empty and NULL texts have
    perplexity 1 and are kept. So are documents whose language has no trusted
    text; their limit is NULL. NULL languages are one language. Repeated rows are
    scored each.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
        F.col(text_col).cast("string").alias("text"),
    )
    trusted = labels.where(F.col(quality_col) == 1).select(F.col(id_col).cast("long").alias("id")).distinct()
    learned = F.pmod(F.xxhash64("id"), F.lit(2)) == 0
    scores = document_losses(texts, trusted.where(learned))
    limits = stored(
        scores.join(trusted.where(~learned), "id", "left_semi")
        .groupBy("lang")
        .agg(F.percentile(F.round("loss", 3), F.array(F.lit(0.5), F.lit(quantile))).alias("q"))
        .select("lang", (F.col("q")[0] + spread * (F.col("q")[1] - F.col("q")[0])).alias("most")),
        "quality",
    )
    return scores.join(limits, "lang", "left").select(
        "id",
        "lang",
        F.exp("loss").alias("perplexity"),
        F.exp("most").alias("limit"),
        F.coalesce(F.col("loss") <= F.col("most"), F.lit(True)).alias("kept"),
    )


ship_by_value(__name__)
