"""Helpers shared by the text operators."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from rentlens._shipping import ship_by_value
from rentlens.session import run_dir


def stored(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once to the shared work folder and read back, so later
    steps neither recompute it nor depend on the executors that made it."""
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_slices(batch: pa.RecordBatch, column: int, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts together have at most ``most_bytes`` bytes,
    or one row each, so that memory follows neither the batch nor its long texts."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < batch.num_rows:
        used = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, used + most_bytes, side="right")))
        yield batch.slice(first, last - first)
        first = last


def worker_state(name: str, make: Callable[[], object]) -> object:
    """An object that a Python worker keeps between tasks, made on first use."""
    home = sys.modules.setdefault("rentlens_worker_state", types.ModuleType("rentlens_worker_state"))
    if not hasattr(home, name):
        setattr(home, name, make())
    return getattr(home, name)


class Memo(dict):
    """``make(key)`` remembered for up to ``limit`` keys. Keys beyond the limit
    are computed again each time, so memory stays bounded and results do not change."""

    def __init__(self, make: Callable, limit: int = 400_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        value = self.make(key)
        if len(self) < self.limit and len(key) < 200:
            self[key] = value
        return value


ship_by_value(__name__)
