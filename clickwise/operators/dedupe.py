"""Duplicate detection and removal for replayed deliveries.

Both operators aggregate by the id and combine inside each task before the shuffle, so a
group of copies, however large, reaches the reducer as one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.session import cut_lineage


def duplicate_report(df: DataFrame, id_col: str) -> DataFrame:
    """Ids held by two or more rows: ``deliveries`` and whether all copies are identical.

    Copies are identical when every column is NULL in all of them, or non-NULL in all of
    them with equal minimum and maximum; these are fixed-width aggregates, so the grouping
    runs as a hash aggregation with partial aggregation before the shuffle. Only rows of
    repeated ids get that far: most ids come once, and a plain count needs much less memory
    for each of them.
    """
    others = [c for c in df.columns if c != id_col]
    deliveries = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n"))
    repeated = cut_lineage(deliveries.where(F.col("_n") >= 2).select(F.col(id_col).alias("_repeated")))
    copies = df.join(repeated, F.col(id_col).eqNullSafe(F.col("_repeated")), "left_semi")
    aggs = [F.count(F.lit(1)).alias("deliveries")]
    for i, c in enumerate(others):
        aggs += [F.count(c).alias(f"_n{i}"), F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    grouped = copies.groupBy(id_col).agg(*aggs)
    same = F.lit(True)
    for i in range(len(others)):
        n, lo, hi = F.col(f"_n{i}"), F.col(f"_lo{i}"), F.col(f"_hi{i}")
        same = same & ((n == 0) | ((n == F.col("deliveries")) & lo.eqNullSafe(hi)))
    return grouped.select(id_col, "deliveries", same.alias("identical"))


def keep_first(df: DataFrame, id_col: str, order_cols: Sequence[str]) -> DataFrame:
    """One row per id: the row with the smallest ``order_cols`` in that order, then the
    smallest remaining columns in table order, NULL last at every step."""
    rest = [c for c in df.columns if c != id_col and c not in order_cols]
    sort_fields = []
    for c in list(order_cols) + rest:
        sort_fields += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(c)]
    best = df.groupBy(id_col).agg(F.min(F.struct(*sort_fields)).alias("_best"))
    return best.select(id_col, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c != id_col]) \
        .select(*df.columns)
