"""Top-k by count and first-n by order.

``limit`` after ``orderBy`` plans as a take-ordered step: every task keeps its own k best
rows and only those reach the final merge, so the whole table is never sorted. The rank
column is numbered after the limit, over at most k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    if k <= 0:
        raise ValueError("k must be positive")
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_values(df: DataFrame, col: str, k: int, count_col: str = "clicks") -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``col``, ties by ascending value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    ranked = top_k(counts, [F.desc(count_col), F.asc(col)], k)
    return ranked.select("rank", col, count_col)
