"""Classifier quality from scored rows: confusion counts, per-label rates, exact and binned
ROC AUC, ROC points, threshold sweeps and calibration bands, all grouped (for example by
model run) and all computed on the executors.

Ranking metrics first collapse rows to one row per (group, score) with positive and negative
counts. Running totals over scores are then computed without a single-task window: those rows are
dealt to ranges of group and score that hold about equally many of them, however the scores are
spread; range totals (a small table) give each range's offset, and only the rows of one range
are ordered together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import cut_lineage


def counted_scores(df: DataFrame, group_cols: Sequence[str] = ("run_id",), id_col: str = "click_id",
                   score: str = "score") -> DataFrame:
    """Each (group, id) once (retried writes are exact copies) and only scored rows."""
    return df.dropDuplicates([*group_cols, id_col]).where(F.col(score).isNotNull())


def prediction(score: str | Column, threshold: float = 0.5) -> Column:
    """Class 1 when the score is strictly above ``threshold``."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > threshold, F.lit(1)).otherwise(F.lit(0))


def confusion(df: DataFrame, group_cols: Sequence[str], label: str, pred: str) -> DataFrame:
    return df.groupBy(*group_cols, label, pred).agg(F.count(F.lit(1)).alias("rows"))


def accuracy(df: DataFrame, group_cols: Sequence[str], label: str, pred: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(label) == F.col(pred), 1)).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("rows"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def label_rates(df: DataFrame, group_cols: Sequence[str], label: str, pred: str,
                labels: Sequence[float] = (0.0, 1.0)) -> DataFrame:
    """precision, recall, false positive rate and true positive rate per group and label,
    each label taken in turn as the positive class; zero denominators give 0."""
    aggs = []
    for i, lab in enumerate(labels):
        is_l, pred_l = F.col(label) == lab, F.col(pred) == lab
        aggs += [F.count(F.when(is_l & pred_l, 1)).alias(f"tp{i}"),
                 F.count(F.when(~is_l & pred_l, 1)).alias(f"fp{i}"),
                 F.count(F.when(is_l & ~pred_l, 1)).alias(f"fn{i}"),
                 F.count(F.when(~is_l & ~pred_l, 1)).alias(f"tn{i}")]
    wide = df.groupBy(*group_cols).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(float(lab)).alias("label"),
                 _ratio(F.col(f"tp{i}"), F.col(f"tp{i}") + F.col(f"fp{i}")).alias("precision"),
                 _ratio(F.col(f"tp{i}"), F.col(f"tp{i}") + F.col(f"fn{i}")).alias("recall"),
                 _ratio(F.col(f"fp{i}"), F.col(f"fp{i}") + F.col(f"tn{i}")).alias("false_positive_rate"),
                 _ratio(F.col(f"tp{i}"), F.col(f"tp{i}") + F.col(f"fn{i}")).alias("true_positive_rate"))
        for i, lab in enumerate(labels)])
    return wide.select(*group_cols, F.inline(rows))


def score_counts(df: DataFrame, group_cols: Sequence[str], score: str, label: str) -> DataFrame:
    """One row per (group, score): ``pos`` rows with label 1 and ``neg`` rows with label 0."""
    return df.groupBy(*group_cols, F.col(score).alias("score")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"),
        F.count(F.when(F.col(label) == 0, 1)).alias("neg"))


def score_ranges(counts: DataFrame, group_cols: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Add ``_b``, the number of each row's range of group and score, higher for higher scores.

    The ranges hold about equally many rows. They are stored, as sampling may cut them elsewhere
    when they are computed again. By default there are as many as shuffle partitions."""
    order = [*group_cols, "score"]
    dealt = counts.repartitionByRange(*([buckets, *order] if buckets else order))
    return cut_lineage(dealt.withColumn("_b", F.spark_partition_id()))


def cumulative_from_top(counts: DataFrame, group_cols: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Add ``pos_ge``/``neg_ge`` (counts at or above each score) and group totals P, N."""
    g = list(group_cols)
    dealt = score_ranges(counts, g, buckets)
    totals = dealt.groupBy(*g, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    group = Window.partitionBy(*g)
    above = group.orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*g, "_b", F.sum("_bp").over(group).alias("P"), F.sum("_bn").over(group).alias("N"),
                           F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_pa"),
                           F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_na"))
    local = Window.partitionBy(*g, "_b").orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = dealt.join(totals, [*g, "_b"]).select(
        *g, "score", "pos", "neg", "P", "N",
        (F.col("_pa") + F.sum("pos").over(local)).alias("pos_ge"),
        (F.col("_na") + F.sum("neg").over(local)).alias("neg_ge"))
    return out


def auc_from_counts(counts: DataFrame, group_cols: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Exact AUC per group from per-score counts: P(positive outscores negative), ties 1/2."""
    cum = cumulative_from_top(counts, group_cols, buckets)
    pairs = F.col("pos") * (F.col("N") - F.col("neg_ge")) + F.col("pos") * F.col("neg") * 0.5
    agg = cum.groupBy(*group_cols).agg(
        F.first("P").alias("positives"), F.first("N").alias("negatives"), F.sum(pairs).alias("_w"))
    return agg.select(
        *group_cols, F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_w") / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc"))


def exact_auc(df: DataFrame, group_cols: Sequence[str], score: str, label: str) -> DataFrame:
    return auc_from_counts(score_counts(df, group_cols, score, label), group_cols)


def roc_points(df: DataFrame, group_cols: Sequence[str], score: str, label: str) -> DataFrame:
    """One point per distinct score t: shares of positives and negatives scoring >= t."""
    cum = cumulative_from_top(score_counts(df, group_cols, score, label), group_cols)
    return cum.select(
        *group_cols, F.col("score").alias("threshold"),
        F.when(F.col("P") > 0, F.col("pos_ge") / F.col("P")).alias("tpr"),
        F.when(F.col("N") > 0, F.col("neg_ge") / F.col("N")).alias("fpr"))


def binned_auc(df: DataFrame, group_cols: Sequence[str], score: str, label: str,
               bins: int = 1000, accuracy: int = 10000) -> DataFrame:
    """AUC of a curve through at most ``bins`` thresholds at approximate score quantiles,
    as a classifier summary reports it. Scores in one bin count as tied."""
    g = list(group_cols)
    probs = [i / bins for i in range(1, bins)]
    edges = df.groupBy(*g).agg(F.percentile_approx(score, probs, accuracy).alias("_edges"))
    counts = score_counts(df, g, score, label)
    binned = counts.join(edges, g).withColumn(
        "score", F.aggregate("_edges", F.lit(0), lambda acc, e: acc + F.when(e < F.col("score"), 1).otherwise(0)))
    per_bin = binned.groupBy(*g, "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    return auc_from_counts(per_bin, g).select(*g, "auc")


def threshold_sweep(df: DataFrame, group_cols: Sequence[str], score: str, label: str,
                    thresholds: Sequence[float]) -> DataFrame:
    """Predicted rows, true positives, precision and recall of class 1 per threshold, from
    one aggregation per group."""
    aggs = [F.count(F.when(F.col(label) == 1, 1)).alias("_p")]
    for i, t in enumerate(thresholds):
        aggs += [F.count(F.when(F.col(score) > t, 1)).alias(f"_pr{i}"),
                 F.count(F.when((F.col(score) > t) & (F.col(label) == 1), 1)).alias(f"_tp{i}")]
    wide = df.groupBy(*group_cols).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_pr{i}").alias("predicted"),
                 F.col(f"_tp{i}").alias("tp"),
                 _ratio(F.col(f"_tp{i}"), F.col(f"_pr{i}")).alias("precision"),
                 _ratio(F.col(f"_tp{i}"), F.col("_p")).alias("recall"))
        for i, t in enumerate(thresholds)])
    return wide.select(*group_cols, F.inline(rows))


def calibration_bands(df: DataFrame, group_cols: Sequence[str], score: str, label: str,
                      bands: int = 10) -> DataFrame:
    """Rows, mean score and observed positive share per score band floor(score * bands)."""
    band = F.least(F.floor(F.col(score) * bands), F.lit(bands - 1)).cast("int")
    return df.groupBy(*group_cols, band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(score).alias("mean_score"),
        F.avg(F.when(F.col(label) == 1, 1.0).otherwise(0.0)).alias("observed"))
