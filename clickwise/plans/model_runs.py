"""Quality of scored model runs on the labelled holdout.

Every report counts each (run, click) once, ignores unscored rows and predicts class 1 when
the score is strictly above 0.5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.operators import metrics as m
from clickwise.session import cut_lineage
from clickwise.sources.tables import read_table

RUN = ["run_id"]
# The nineteen thresholds 0.05, 0.10, ..., 0.95 of the precision-recall sweep.
SWEEP_THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    holdout = read_table(spark, base_dir, "scored_holdout")
    return m.counted_scores(holdout).withColumn("prediction", m.prediction("score"))


def confusion_matrix_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of (true label, predicted class) per run."""
    s = _scored(spark, base_dir).withColumnRenamed("is_attributed", "label")
    return m.confusion(s, RUN, "label", "prediction")


def accuracy_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, correctly classified rows and accuracy per run."""
    return m.accuracy(_scored(spark, base_dir), RUN, "is_attributed", "prediction")


def label_metrics_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall, false and true positive rate per run and label."""
    return m.label_rates(_scored(spark, base_dir), RUN, "is_attributed", "prediction")


def metric_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct labels of each run, numbered from 0 in ascending order."""
    labels = _scored(spark, base_dir).select("run_id", F.col("is_attributed").cast("double").alias("label")).distinct()
    w = Window.partitionBy("run_id").orderBy("label")
    return labels.select("run_id", (F.dense_rank().over(w) - 1).cast("int").alias("idx"), "label")


def roc_auc_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC per run with its positive and negative counts; ties count one half."""
    return m.exact_auc(_scored(spark, base_dir), RUN, "score", "is_attributed")


def roc_curve_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """True and false positive rate at every distinct score of each run."""
    return m.roc_points(_scored(spark, base_dir), RUN, "score", "is_attributed")


def approx_roc_auc_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC per run from a curve with at most 1000 thresholds."""
    return m.binned_auc(_scored(spark, base_dir), RUN, "score", "is_attributed", bins=1000)


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall of class 1 per run at thresholds 0.05 to 0.95."""
    return m.threshold_sweep(_scored(spark, base_dir), RUN, "score", "is_attributed", SWEEP_THRESHOLDS)


def score_calibration_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean predicted score against observed conversion rate in ten score bands per run."""
    return m.calibration_bands(_scored(spark, base_dir), RUN, "score", "is_attributed", 10)


def evaluate_model_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: rows, positives, accuracy and exact ROC AUC."""
    s = _scored(spark, base_dir)
    acc = m.accuracy(s, RUN, "is_attributed", "prediction")
    auc = m.exact_auc(s, RUN, "score", "is_attributed")
    return acc.join(auc, RUN).select("run_id", "rows", "positives", "accuracy", "auc")


def run_score_agreement(spark: SparkSession, base_dir: str, run_a: str = "m-0307-a",
                        run_b: str = "m-0307-b") -> DataFrame:
    """Two runs compared on the clicks both scored: pairs, prediction disagreements, score
    correlation and each run's exact AUC over the paired clicks."""
    s = _scored(spark, base_dir)
    a = s.where(F.col("run_id") == run_a).select(
        "click_id", F.col("score").alias("sa"), F.col("prediction").alias("pa"), F.col("is_attributed").alias("la"))
    b = s.where(F.col("run_id") == run_b).select(
        "click_id", F.col("score").alias("sb"), F.col("prediction").alias("pb"), F.col("is_attributed").alias("lb"))
    paired = cut_lineage(a.join(b, "click_id"))
    summary = paired.agg(
        F.count(F.lit(1)).alias("pairs"), F.count(F.when(F.col("pa") != F.col("pb"), 1)).alias("disagree"),
        F.when((F.stddev_pop("sa") > 0) & (F.stddev_pop("sb") > 0), F.corr("sa", "sb")).alias("pearson"))
    long = paired.select(F.inline(F.array(
        F.struct(F.lit("a").alias("which"), F.col("sa").alias("score"), F.col("la").alias("label")),
        F.struct(F.lit("b").alias("which"), F.col("sb").alias("score"), F.col("lb").alias("label")))))
    auc = cut_lineage(m.exact_auc(long, ["which"], "score", "label"))
    auc_a = auc.where(F.col("which") == "a").select("auc").scalar()
    auc_b = auc.where(F.col("which") == "b").select("auc").scalar()
    return summary.select("pairs", "disagree", "pearson", auc_a.alias("auc_a"), auc_b.alias("auc_b"))


_COUNTED_SQL = """(SELECT DISTINCT run_id, click_id, is_attributed, score,
       CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction
FROM scored_holdout WHERE score IS NOT NULL)"""

CONFUSION_MATRIX_BY_RUN_SQL = f"""
SELECT run_id, is_attributed AS label, prediction, count(*) AS rows
FROM {_COUNTED_SQL} GROUP BY 1, 2, 3"""

ACCURACY_BY_RUN_SQL = f"""
SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE is_attributed = prediction) AS correct,
       (count(*) FILTER (WHERE is_attributed = prediction))::DOUBLE / count(*) AS accuracy
FROM {_COUNTED_SQL} GROUP BY 1"""

LABEL_METRICS_BY_RUN_SQL = f"""
WITH c AS (SELECT * FROM {_COUNTED_SQL}),
l AS (SELECT run_id, lab FROM (SELECT DISTINCT run_id FROM c), (VALUES (0), (1)) v(lab)),
k AS (SELECT l.run_id, l.lab,
        count(*) FILTER (WHERE is_attributed = lab AND prediction = lab) AS tp,
        count(*) FILTER (WHERE is_attributed <> lab AND prediction = lab) AS fp,
        count(*) FILTER (WHERE is_attributed = lab AND prediction <> lab) AS fn,
        count(*) FILTER (WHERE is_attributed <> lab AND prediction <> lab) AS tn
      FROM l JOIN c USING (run_id) GROUP BY 1, 2)
SELECT run_id, lab::DOUBLE AS label,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
       CASE WHEN fp + tn > 0 THEN fp / (fp + tn) ELSE 0 END AS false_positive_rate,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS true_positive_rate
FROM k"""

METRIC_LABELS_SQL = f"""
SELECT run_id, (dense_rank() OVER (PARTITION BY run_id ORDER BY label) - 1)::INTEGER AS idx, label
FROM (SELECT DISTINCT run_id, is_attributed::DOUBLE AS label FROM {_COUNTED_SQL})"""

_AUC_SQL = f"""
(SELECT p.run_id, count(*) FILTER (WHERE p.score > n.score) + 0.5 * count(*) FILTER (WHERE p.score = n.score) AS w
 FROM (SELECT * FROM {_COUNTED_SQL} WHERE is_attributed = 1) p
 JOIN (SELECT * FROM {_COUNTED_SQL} WHERE is_attributed = 0) n USING (run_id) GROUP BY 1)"""

ROC_AUC_BY_RUN_SQL = f"""
WITH t AS (SELECT run_id, count(*) FILTER (WHERE is_attributed = 1) AS positives,
                  count(*) FILTER (WHERE is_attributed = 0) AS negatives
           FROM {_COUNTED_SQL} GROUP BY 1)
SELECT t.run_id, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN w / (positives * negatives::DOUBLE) END AS auc
FROM t LEFT JOIN {_AUC_SQL} a USING (run_id)"""

ROC_CURVE_POINTS_SQL = f"""
WITH c AS (SELECT * FROM {_COUNTED_SQL}),
t AS (SELECT run_id, count(*) FILTER (WHERE is_attributed = 1) AS P,
             count(*) FILTER (WHERE is_attributed = 0) AS N FROM c GROUP BY 1),
s AS (SELECT DISTINCT run_id, score FROM c)
SELECT s.run_id, s.score AS threshold,
       CASE WHEN P > 0 THEN (SELECT count(*) FROM c WHERE c.run_id = s.run_id AND c.score >= s.score AND is_attributed = 1)::DOUBLE / P END AS tpr,
       CASE WHEN N > 0 THEN (SELECT count(*) FROM c WHERE c.run_id = s.run_id AND c.score >= s.score AND is_attributed = 0)::DOUBLE / N END AS fpr
FROM s JOIN t USING (run_id)"""

THRESHOLD_SWEEP_SQL = f"""
WITH c AS (SELECT * FROM {_COUNTED_SQL}),
t AS (SELECT round(0.05 * i, 2)::DOUBLE AS threshold FROM range(1, 20) r(i)),
p AS (SELECT run_id, count(*) FILTER (WHERE is_attributed = 1) AS positives FROM c GROUP BY 1)
SELECT c.run_id, t.threshold, count(*) FILTER (WHERE score > t.threshold) AS predicted,
       count(*) FILTER (WHERE score > t.threshold AND is_attributed = 1) AS tp,
       CASE WHEN count(*) FILTER (WHERE score > t.threshold) > 0 THEN
         (count(*) FILTER (WHERE score > t.threshold AND is_attributed = 1))::DOUBLE
         / count(*) FILTER (WHERE score > t.threshold) ELSE 0 END AS precision,
       CASE WHEN max(positives) > 0 THEN
         (count(*) FILTER (WHERE score > t.threshold AND is_attributed = 1))::DOUBLE / max(positives) ELSE 0 END AS recall
FROM c JOIN p USING (run_id), t GROUP BY 1, 2"""

SCORE_CALIBRATION_BINS_SQL = f"""
SELECT run_id, least(floor(score * 10), 9)::INTEGER AS band, count(*) AS rows, avg(score) AS mean_score,
       avg(CASE WHEN is_attributed = 1 THEN 1.0 ELSE 0.0 END) AS observed
FROM {_COUNTED_SQL} GROUP BY 1, 2"""

EVALUATE_MODEL_RUNS_SQL = f"""
WITH t AS (SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE is_attributed = 1) AS positives,
                  count(*) FILTER (WHERE is_attributed = 0) AS negatives,
                  (count(*) FILTER (WHERE is_attributed = prediction))::DOUBLE / count(*) AS accuracy
           FROM {_COUNTED_SQL} GROUP BY 1)
SELECT t.run_id, rows, positives, accuracy,
       CASE WHEN positives > 0 AND negatives > 0 THEN w / (positives * negatives::DOUBLE) END AS auc
FROM t LEFT JOIN {_AUC_SQL} a USING (run_id)"""

RUN_SCORE_AGREEMENT_SQL = f"""
WITH a AS (SELECT * FROM {_COUNTED_SQL} WHERE run_id = 'm-0307-a'),
b AS (SELECT * FROM {_COUNTED_SQL} WHERE run_id = 'm-0307-b'),
p AS (SELECT a.click_id, a.score sa, b.score sb, a.prediction pa, b.prediction pb,
             a.is_attributed la, b.is_attributed lb FROM a JOIN b USING (click_id)),
ua AS (SELECT (count(*) FILTER (WHERE x.sa > y.sa) + 0.5 * count(*) FILTER (WHERE x.sa = y.sa))
              / (count(*)::DOUBLE) AS auc
       FROM (SELECT * FROM p WHERE la = 1) x, (SELECT * FROM p WHERE la = 0) y),
ub AS (SELECT (count(*) FILTER (WHERE x.sb > y.sb) + 0.5 * count(*) FILTER (WHERE x.sb = y.sb))
              / (count(*)::DOUBLE) AS auc
       FROM (SELECT * FROM p WHERE lb = 1) x, (SELECT * FROM p WHERE lb = 0) y)
SELECT count(*) AS pairs, count(*) FILTER (WHERE pa <> pb) AS disagree,
       CASE WHEN stddev_pop(sa) > 0 AND stddev_pop(sb) > 0 THEN corr(sa, sb) END AS pearson,
       (SELECT auc FROM ua) AS auc_a, (SELECT auc FROM ub) AS auc_b
FROM p"""
