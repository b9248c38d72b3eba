"""Exact duplicates by a tree merge of sorted digest runs.

Every task turns its texts into a run of digests, sorted by digest. Runs are then merged in
rounds: ``fan_in`` neighbouring runs exchange their rows so that each of the
partners takes over one part of the digest range, and merges the sorted pieces it received.
After log(runs) rounds every digest lives in exactly one place. Copies lie side by side in a
merged run and collapse at every level, so a text that fills a third of the table costs one row per run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from rentlens._shipping import ship_by_value
from rentlens.llm.common import stored


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(t.as_py() or "").encode("utf-8", "surrogatepass").lower() for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
                pa.array([len(t) for t in texts], pa.int64()),
            ],
            ["id", "digest", "n_bytes"],
        )


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, digest, n_bytes): SHA-256 and length of each text with A-Z lower-cased."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_digest_batches, "id long, digest binary, n_bytes long")


def _collapse(rows: pa.Table) -> pa.Table:
    """One row for each stretch of equal texts."""
    rows = rows.combine_chunks()
    other = np.zeros(max(rows.num_rows - 1, 0), bool)
    for name in ("run", "digest", "n_bytes"):
        column = rows.column(name)
        other |= pc.not_equal(column[1:], column[:-1]).to_numpy()
    firsts = np.flatnonzero(np.r_[True, other])
    stretch = pa.array(np.r_[0, np.cumsum(other)])
    merged = (
        rows.select(["smallest_id", "largest_id", "copies"])
        .append_column("stretch", stretch)
        .group_by("stretch", use_threads=False)
        .aggregate([("smallest_id", "min"), ("largest_id", "max"), ("copies", "sum")])
        .sort_by("stretch")
    )
    columns = [merged.column(name) for name in ("smallest_id_min", "largest_id_max", "copies_sum")]
    return pa.table([*rows.select(["run", "digest", "n_bytes"]).take(pa.array(firsts)).columns, *columns], rows.schema)


def merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge equal neighbours of rows sorted by run and digest. Only the last text
    of a batch is held back, as it may go on in the next one."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = _collapse(rows if held is None else pa.concat_tables([held, rows]))
        held = rows.slice(rows.num_rows - 1)
        yield from rows.slice(0, rows.num_rows - 1).to_batches()
    if held is not None:
        yield from held.to_batches()


def merge_runs(digests: DataFrame, fan_in: int = 8) -> DataFrame:
    """(digest, n_bytes, smallest_id, largest_id, copies), one row per distinct text.

    Each partition of the result is sorted by digest.
    """
    runs = digests.rdd.getNumPartitions()
    level = digests.select(
        F.spark_partition_id().cast("long").alias("run"),
        "digest",
        "n_bytes",
        F.col("id").alias("smallest_id"),
        F.col("id").alias("largest_id"),
        F.lit(1).cast("long").alias("copies"),
    )
    in_order = ["run", "digest", "n_bytes"]
    level = level.sortWithinPartitions(*in_order).mapInArrow(merge_sorted, level.schema)
    position = F.conv(F.substring(F.hex("digest"), 1, 8), 16, 10).cast("long")
    parts, groups = 1, runs
    while groups > 1:
        parts, groups = parts * fan_in, -(-groups // fan_in)
        level = (
            level.withColumn("run", F.floor(F.col("run") / fan_in))
            .repartition(runs, "run", F.shiftright(position * (8 * parts), 32))
            .sortWithinPartitions(*in_order)
            .mapInArrow(merge_sorted, level.schema)
        )
    return level.drop("run")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest", fan_in: int = 8
) -> DataFrame:
    """One row per document: (id, keep_id, group_size, kept, digest).

    Texts are equal when they are identical after lower-casing A-Z; NULL counts
    as empty text, so NULL and empty texts form one group. ``keep`` chooses
    whether the largest or the smallest id of a group stays. Rows that repeat
    the kept id are all marked kept. A NULL id never stands for a group unless
    the group has no other id. An empty table gives an empty result, and other
    columns of ``docs`` are not read.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    digests = stored(text_digests(docs, id_col, text_col), "exact-dedup")
    groups = merge_runs(digests, fan_in).select(
        "digest", "n_bytes", F.col(f"{keep}_id").alias("keep_id"), F.col("copies").alias("group_size")
    )
    return digests.join(groups, ["digest", "n_bytes"]).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


ship_by_value(__name__)
