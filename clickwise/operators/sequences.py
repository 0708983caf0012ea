"""Each row's place in the sequence of its group: how many rows came before, and the time since
the previous and until the next one.

A window over the group alone would bring a whole sequence, such as a gateway's, to one task.
Rows are therefore dealt to segments by ranges of group, time and id, which cuts a long sequence
into stretches of time. Within a segment, windows do the work. What a sequence needs from its
other segments is its row count and its first and last time there; only the first and the last
group of a segment can go on in another one, so that table has a few rows per segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.operators.target_encoding import all_present
from clickwise.session import cut_lineage


def _seconds(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1e6)


def _carried(rows: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Per segment and group that lies in several: rows before the segment, the last time before
    it and the first time after it."""
    group = F.struct(*keys)
    edges = (rows.groupBy("_segment").agg(F.min(group).alias("lo"), F.max(group).alias("hi"))
             .select(F.explode(F.array("lo", "hi")).alias("group")).groupBy("group").count()
             .where("count > 1").select("group.*"))
    parts = rows.join(edges, list(keys), "left_semi").groupBy(*keys, "_segment").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(time_col).alias("_from"), F.max(time_col).alias("_to"))
    order = Window.partitionBy(*keys).orderBy("_segment")
    return parts.select(
        *keys, "_segment", F.sum("_rows").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.lag("_to").over(order).alias("_last"), F.lead("_from").over(order).alias("_next"))


def sequence_features(df: DataFrame, keys: Sequence[str], time_col: str, id_col: str,
                      segments: int | None = None) -> DataFrame:
    """One row per ``id_col``: ``earlier_clicks``, ``seconds_since_previous``, ``seconds_to_next``.

    The sequence of ``keys`` is ordered by time, then id. Rows that share an id are copies and
    count once. Those without a key or a time belong to no sequence and get NULL; so does the gap
    before the first row and after the last one. ``segments`` is the number of ranges, by default
    that of shuffle partitions; no task holds more than a range.
    """
    rank = [*keys, time_col, id_col]
    narrow, present = df.select(*rank), all_present([*keys, time_col])
    ranges = [segments, *rank] if segments else rank
    # Copies are equal in all these columns, so they meet in one range and go without a shuffle.
    # The segments are stored, as a range may be cut elsewhere when it is computed again.
    rows = cut_lineage(narrow.where(present).repartitionByRange(*ranges).dropDuplicates(rank)
                       .withColumn("_segment", F.spark_partition_id()))
    carried = cut_lineage(_carried(rows, keys, time_col))
    order = Window.partitionBy("_segment", *keys).orderBy(time_col, id_col)
    at = F.col(time_col)
    placed = rows.join(carried, [*keys, "_segment"], "left").select(
        id_col, (F.row_number().over(order) - 1 + F.coalesce("_before", F.lit(0))).alias("earlier_clicks"),
        _seconds(F.coalesce(F.lag(at).over(order), "_last"), at).alias("seconds_since_previous"),
        _seconds(at, F.coalesce(F.lead(at).over(order), "_next")).alias("seconds_to_next"))
    none = narrow.where(~present).select(id_col).distinct().select(
        id_col, F.lit(None).cast("bigint").alias("earlier_clicks"),
        F.lit(None).cast("double").alias("seconds_since_previous"), F.lit(None).cast("double").alias("seconds_to_next"))
    return placed.unionByName(none)
