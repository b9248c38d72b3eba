"""Partitions that follow the size of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000


def deal(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` so that of ``n_rows`` a task gets about ``ROWS_PER_TASK``.

    The session's number of shuffle partitions is fixed, so with it the rows and the memory of
    each task grow with the table. Where that number is enough, ``rows`` stay as they are."""
    needed = -(-n_rows // ROWS_PER_TASK)
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(needed, *keys) if needed > usual else rows
