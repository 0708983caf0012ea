"""Column profiles of a table: moments, exact and approximate quartiles, histograms,
cardinality and schema inventory.

Numeric columns are unpivoted to ``(column_name, value)`` in one scan so every statistic is
one grouped aggregation over all columns at once.

Exact quartiles never gather a column in one task. Values are cut into equal-width range
buckets per column; bucket counts (a few thousand rows per column) give each bucket's
starting rank; the buckets holding a wanted rank are cut again into sub-buckets the same
way, and only the wanted sub-buckets are grouped by value and ranked. Quartile ``p`` is
the value at position ``p * (count - 1)`` of the ascending values, interpolated linearly
between neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import cut_lineage

QUARTILES = (0.25, 0.5, 0.75)


def numeric_long(df: DataFrame, cols: Sequence[str], name_col: str = "column_name",
                 value_col: str = "value") -> DataFrame:
    """One row per (row, column) with the value as DOUBLE, NULLs kept."""
    casted = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    return casted.unpivot([], list(cols), name_col, value_col)


def exact_quantiles(long_df: DataFrame, probs: Sequence[float] = QUARTILES,
                    name_col: str = "column_name", value_col: str = "value",
                    buckets: int = 4096, stats: DataFrame | None = None) -> DataFrame:
    """Interpolated quantiles per group: ``(name_col, p, q)``, one row per group and ``p``.

    Two levels of equal-width range buckets narrow each wanted rank down to one sub-bucket
    (``buckets`` squared per group), and only the values of those sub-buckets are ranked.
    ``stats`` may supply the per-group non-NULL count ``n``, minimum ``lo`` and maximum
    ``hi`` when a caller has already aggregated them.
    """
    g = name_col
    vals = long_df.where(F.col(value_col).isNotNull() & ~F.isnan(value_col)).select(
        g, F.col(value_col).alias("v"))
    # The small tables below (one row per column, per wanted rank, per wanted bucket) are
    # materialised once; otherwise every reuse would re-derive them from the full table.
    if stats is None:
        stats = cut_lineage(vals.groupBy(g).agg(
            F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")))
    stats = stats.where(F.col("n") > 0).select(g, "n", "lo", "hi")
    width = (F.col("hi") - F.col("lo")) / buckets
    b1 = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / width), F.lit(buckets - 1))).cast("int")
    with_b1 = vals.join(stats.select(g, "lo", "hi"), g).select(g, "v", "lo", "hi", b1.alias("b1"))

    targets = stats.select(
        g, F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"), "n"
    ).withColumn("pos", F.col("p") * (F.col("n") - 1)).select(
        g, "p", "pos",
        F.explode(F.array(F.floor("pos").cast("long"), F.ceil("pos").cast("long"))).alias("r")
    ).dropDuplicates([g, "p", "r"])

    # Level 1: rank offset of every top-level bucket.
    c1 = with_b1.groupBy(g, "b1").agg(F.count(F.lit(1)).alias("cnt"))
    c1 = c1.withColumn("start1", F.sum("cnt").over(Window.partitionBy(g).orderBy("b1")) - F.col("cnt"))
    hit1 = cut_lineage(targets.join(c1, g).where(
        (F.col("r") >= F.col("start1")) & (F.col("r") < F.col("start1") + F.col("cnt"))
    ).select(g, "p", "pos", "r", "b1", "start1"))

    # Level 2: sub-buckets inside the wanted top-level buckets only.
    wanted1 = hit1.select(g, "b1", "start1").distinct()
    sub_lo = F.col("lo") + F.col("b1") * width
    b2 = F.when(width == 0, F.lit(0)).otherwise(
        F.greatest(F.lit(0), F.least(F.floor((F.col("v") - sub_lo) / (width / buckets)), F.lit(buckets - 1)))
    ).cast("int")
    inner = with_b1.join(wanted1.select(g, "b1"), [g, "b1"], "left_semi").select(g, "v", "b1", b2.alias("b2"))
    c2 = inner.groupBy(g, "b1", "b2").agg(F.count(F.lit(1)).alias("cnt")).join(wanted1, [g, "b1"])
    c2 = c2.withColumn("start2", F.col("start1") - F.col("cnt")
                       + F.sum("cnt").over(Window.partitionBy(g, "b1").orderBy("b2")))
    hit2 = cut_lineage(hit1.join(c2.select(g, "b1", "b2", "start2", "cnt"), [g, "b1"]).where(
        (F.col("r") >= F.col("start2")) & (F.col("r") < F.col("start2") + F.col("cnt"))
    ).select(g, "p", "pos", "r", "b1", "b2", "start2"))

    # Rank the distinct values of the wanted sub-buckets.
    wanted2 = hit2.select(g, "b1", "b2").distinct()
    per_value = inner.join(wanted2, [g, "b1", "b2"], "left_semi").groupBy(g, "b1", "b2", "v").agg(
        F.count(F.lit(1)).alias("k"))
    per_value = per_value.withColumn(
        "local", F.sum("k").over(Window.partitionBy(g, "b1", "b2").orderBy("v")) - F.col("k"))
    hit = hit2.join(per_value, [g, "b1", "b2"]).where(
        (F.col("r") >= F.col("start2") + F.col("local"))
        & (F.col("r") < F.col("start2") + F.col("local") + F.col("k"))
    ).select(g, "p", "pos", "r", "v")
    return hit.groupBy(g, "p").agg(
        F.min("pos").alias("pos"), F.min_by("v", "r").alias("v0"), F.max_by("v", "r").alias("v1"),
    ).select(g, "p", (F.col("v0") + (F.col("pos") - F.floor("pos")) * (F.col("v1") - F.col("v0"))).alias("q"))


def _quartile_columns(quantiles: DataFrame, name_col: str = "column_name") -> DataFrame:
    return quantiles.groupBy(name_col).agg(*[
        F.max(F.when(F.col("p") == p, F.col("q"))).alias(f"q{int(p * 100)}") for p in QUARTILES])


def _summary(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The long table and one materialised row per column: non-NULL count ``n``, NULL count,
    mean, sample std and ``lo``/``hi`` (min, max), all from one grouped aggregation."""
    long = numeric_long(df, cols)
    v = F.col("value")
    present = v.isNotNull() & ~F.isnan(v)
    summary = long.groupBy("column_name").agg(
        F.count(F.when(present, 1)).alias("n"), F.count(F.when(v.isNull(), 1)).alias("nulls"),
        F.avg(F.when(present, v)).alias("mean"), F.stddev_samp(F.when(present, v)).alias("std"),
        F.min(F.when(present, v)).alias("lo"), F.max(F.when(present, v)).alias("hi"))
    return long, cut_lineage(summary)


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, std, min, interpolated quartiles and max per numeric column."""
    return _described(df, cols).drop("nulls", "_pos")


def cardinality(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values per column, a missing value counting as one; and whether any is NULL.

    Each column is counted in a scan of its own, which reads nothing else and sends each value once
    per task. One aggregation for all would copy every row once per column."""
    def count(c: str) -> DataFrame:
        return df.select(F.col(c).alias("v")).distinct().agg(
            F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("distinct_values"),
            (F.count(F.lit(1)) > F.count("v")).alias("has_null"))
    return reduce(DataFrame.unionByName, map(count, cols))


def profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """describe() plus NULL count and cardinality (NULL counting as one value). Distinct values
    are counted in the column's own type, so large whole numbers stay apart."""
    counts = cut_lineage(cardinality(df, cols))
    return (_described(df, cols).join(counts, "column_name").orderBy("_pos")
            .withColumn("cardinality", F.col("distinct_values").cast("bigint"))
            .drop("_pos", "distinct_values", "has_null"))


def _described(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The columns of describe() with NULL counts and each column's place, from one summary
    aggregation and the distributed quartile search."""
    long, summary = _summary(df, cols)
    q = _quartile_columns(exact_quantiles(long, stats=summary))
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    has_data = F.col("n") > 0
    return order.join(summary, "column_name", "left").join(q, "column_name", "left").orderBy("_pos").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
        F.when(has_data, F.col("mean")).alias("mean"),
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        F.when(has_data, F.col("lo")).alias("min"), "q25", "q50", "q75",
        F.when(has_data, F.col("hi")).alias("max"), "_pos")


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bin counts per column over its non-NULL values.

    The range is [min, max], or value +- 0.5 when all values are equal; the last bin also
    holds the maximum. Every bin is returned, empty ones with 0 rows.
    """
    # The ranges are a single row; as literals they let each task count its rows into bins
    # before anything is shuffled.
    values = {c: F.col(c).cast("double") for c in cols}
    ends = df.agg(*[f(v) for v in values.values() for f in (F.min, F.max)]).first()
    ranges = {}
    for c, lo, hi in zip(cols, ends[::2], ends[1::2]):
        if lo is not None:
            lo, hi = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
            ranges[c] = lo, (hi - lo) / bins
    all_bins = df.sparkSession.createDataFrame(
        [(c, lo, w, i) for c, (lo, w) in ranges.items() for i in range(bins)],
        "column_name string, lo double, w double, bin int")
    if not ranges:
        counts = all_bins.select("column_name", "bin", F.lit(0).alias("rows"))
    else:
        binned = df.select(*[F.when(values[c].isNotNull(), F.least(F.floor((values[c] - lo) / w), F.lit(bins - 1)))
                             .cast("int").alias(c) for c, (lo, w) in ranges.items()])
        counts = (binned.unpivot([], list(ranges), "column_name", "bin").where(F.col("bin").isNotNull())
                  .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("rows")))
    return all_bins.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_low"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_high"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def schema_profile(df: DataFrame) -> DataFrame:
    """Position, type name and non-NULL count of every column, with the table's row count."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(f.name).alias(f"__nn{i}") for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                 F.col(f"__nn{i}").alias("non_null"), F.col("__rows").alias("rows"))
        for i, f in enumerate(fields)])
    return wide.select(F.inline(rows))


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = QUARTILES,
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles from a mergeable sketch; each is a value of the column and its
    rank is within about ``count / accuracy`` of the exact one."""
    long = numeric_long(df, cols)
    agg = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.percentile_approx("value", list(probs), accuracy).alias("qs"))
    return agg.select("column_name", "count", *[
        F.col("qs")[i].alias(f"q{int(p * 100)}") for i, p in enumerate(probs)])
