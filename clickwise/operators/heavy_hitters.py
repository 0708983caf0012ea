"""Heavy hitters in one pass with bounded memory (Misra-Gries summaries).

Each task folds its Arrow batches into a summary of at most ``capacity`` counters: a
batch's exact value counts are merged in and, whenever more than ``capacity`` keys remain,
the (capacity+1)-th largest count is subtracted from all and non-positive keys are dropped.
Summaries of all tasks are merged the same way by Spark. Every estimate is at most the true
count and at least the true count minus ``rows / (capacity + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import cut_lineage


def _summaries(col: str, capacity: int):
    """The per-task fold. It references nothing from this package, so Spark ships it to the
    Python workers by value and they need only numpy and pandas."""

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            summary = summary.add(pdf[col].dropna().value_counts(), fill_value=0).astype("int64")
            if len(summary) > capacity:
                counts = summary.to_numpy()
                cut = np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1]
                summary = summary - cut
                summary = summary[summary > 0]
        yield pd.DataFrame({
            "key": pd.array(summary.index.to_numpy(dtype="int64"), dtype="Int64"),
            "cnt": summary.to_numpy(dtype="int64"),
            "part_rows": np.zeros(len(summary), dtype="int64"),
        })
        # one row per task carries the task's row count under a NULL key
        yield pd.DataFrame({"key": pd.array([None], dtype="Int64"), "cnt": np.zeros(1, dtype="int64"),
                            "part_rows": np.array([rows], dtype="int64")})

    return fold


def heavy_hitters(df: DataFrame, col: str, capacity: int = 2000) -> DataFrame:
    """Candidate heavy keys of ``col`` with lower-bound estimates ``est``, plus ``rows``,
    the table's row count, and ``max_error``, the bound on every estimate's shortfall."""
    partial = df.select(F.col(col).cast("long").alias(col)).mapInPandas(
        _summaries(col, capacity), "key long, cnt long, part_rows long")
    # Stored, as both the row count and the ranking read it and neither should scan the table again.
    merged = cut_lineage(partial.groupBy("key").agg(F.sum("cnt").alias("cnt"), F.sum("part_rows").alias("part_rows")))
    rows = merged.agg(F.sum("part_rows")).scalar()
    keyed = merged.where(F.col("key").isNotNull()).select("key", "cnt")
    # The global merge: subtract the (capacity+1)-th largest merged count.
    ranked = keyed.orderBy(F.desc("cnt")).limit(capacity + 1).withColumn(
        "_r", F.row_number().over(Window.orderBy(F.desc("cnt"))))
    cut = ranked.agg(F.coalesce(F.max(F.when(F.col("_r") == capacity + 1, F.col("cnt"))), F.lit(0))).scalar()
    return ranked.select(
        F.col("key").alias(col), (F.col("cnt") - cut).alias("est"), rows.alias("rows"),
        (rows / F.lit(capacity + 1)).alias("max_error")).where(F.col("est") > 0)
