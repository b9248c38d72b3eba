"""Chart-ready reshaping of a district summary.

The summary has one row per district; the chart wants one value per
(district, statistic) in series order, stacked.  All of it is bounded by the
district configuration, so these steps work on a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Series labels of the rent chart, in series order: minimum, maximum, mean, median.
CHART_LABELS = ("最小值", "最大值", "平均值", "中位数")
# Plain labels of the same four statistics, for the matrix layout.
PLAIN_LABELS = ("min", "max", "mean", "median")
_STATS = ("min_price", "max_price", "mean_price", "median_price")


def _long(summary: DataFrame, labels) -> DataFrame:
    cells = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("stat_pos"),
                F.lit(label).alias("stat"),
                F.col(stat).cast("double").alias("value"),
            )
            for i, (label, stat) in enumerate(zip(labels, _STATS))
        ]
    )
    return summary.select("pos", "area", F.inline(cells))


def chart_series(summary: DataFrame, labels=CHART_LABELS) -> DataFrame:
    """(pos, area, stat_pos, stat, value): four rows per district, NULL values
    kept for districts without data."""
    return _long(summary, labels)


def stack_series(series: DataFrame) -> DataFrame:
    """Add the bottom and top of each bar segment: running sums of a
    district's values in series order.  Both are NULL where value is NULL."""
    w = Window.partitionBy("pos").orderBy("stat_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = w.rowsBetween(Window.unboundedPreceding, -1)
    shown = F.col("value").isNotNull()
    out = series.withColumn("stack_hi", F.when(shown, F.sum("value").over(w)))
    return out.withColumn("stack_lo", F.when(shown, F.coalesce(F.sum("value").over(below), F.lit(0.0)))).select(
        "pos", "area", "stat_pos", "stat", "value", "stack_lo", "stack_hi"
    )


def summary_matrix(summary: DataFrame, labels=PLAIN_LABELS) -> DataFrame:
    """Four rows (min, max, mean, median), each with one value per district
    ordered by ``pos``.  Values are collected inside structs so a NULL value
    keeps its slot."""
    cells = _long(summary, labels)
    grouped = cells.groupBy("stat_pos", "stat").agg(
        F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("cells")
    )
    return grouped.select(
        "stat_pos", "stat", F.transform("cells", lambda c: c["value"]).alias("values")
    ).coalesce(1).sortWithinPartitions("stat_pos")
