import pytest
from pyspark.sql import functions as F

from clickwise.operators import metrics as m
from clickwise.plans import model_runs as mr
from tests.oracle import assert_same

CASES = [
    (mr.confusion_matrix_by_run, mr.CONFUSION_MATRIX_BY_RUN_SQL),
    (mr.accuracy_by_run, mr.ACCURACY_BY_RUN_SQL),
    (mr.label_metrics_by_run, mr.LABEL_METRICS_BY_RUN_SQL),
    (mr.metric_labels, mr.METRIC_LABELS_SQL),
    (mr.roc_auc_by_run, mr.ROC_AUC_BY_RUN_SQL),
    (mr.roc_curve_points, mr.ROC_CURVE_POINTS_SQL),
    (mr.threshold_sweep, mr.THRESHOLD_SWEEP_SQL),
    (mr.score_calibration_bins, mr.SCORE_CALIBRATION_BINS_SQL),
    (mr.evaluate_model_runs, mr.EVALUATE_MODEL_RUNS_SQL),
    (mr.run_score_agreement, mr.RUN_SCORE_AGREEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, odd_dir, job, sql):
    for d in (sf_mid, odd_dir):
        assert_same(job(spark, d), sql, d)


def test_recorded_confusion_rates(spark):
    # two confusion tables whose rates equal the figures two earlier training runs printed
    runs = {"r1": (99751, 22, 192, 35), "r2": (252, 8, 35, 192)}
    rows = []
    for run, (tn, fp, fn, tp) in runs.items():
        rows += [(run, 0.0, 0.0)] * tn + [(run, 0.0, 1.0)] * fp + [(run, 1.0, 0.0)] * fn + [(run, 1.0, 1.0)] * tp
    df = spark.createDataFrame(rows, "run string, label double, pred double")
    acc = {r.run: r.accuracy for r in m.accuracy(df, ["run"], "label", "pred").collect()}
    assert acc["r1"] == pytest.approx(0.99786) and acc["r2"] == pytest.approx(0.9117043121149897)
    rates = {(r.run, r.label): r for r in m.label_rates(df, ["run"], "label", "pred").collect()}
    assert rates[("r1", 0.0)].precision == pytest.approx(0.9980789049758362)
    assert rates[("r1", 1.0)].precision == pytest.approx(0.6140350877192983)
    assert rates[("r1", 1.0)].recall == pytest.approx(0.15418502202643172)
    assert rates[("r1", 0.0)].false_positive_rate == pytest.approx(0.8458149779735683)
    assert rates[("r2", 1.0)].precision == pytest.approx(0.96)
    assert rates[("r2", 0.0)].recall == pytest.approx(0.9692307692307692)
    assert rates[("r2", 1.0)].false_positive_rate == pytest.approx(0.03076923076923077)


def test_auc_with_ties(spark):
    rows = [(0.1, 0), (0.4, 0), (0.4, 1), (0.5, 1), (0.7, 0), (0.9, 1)]
    df = spark.createDataFrame([("x", s, l) for s, l in rows], "g string, score double, label int")
    assert m.exact_auc(df, ["g"], "score", "label").first().auc == pytest.approx(6.5 / 9)
    # few buckets: offsets across buckets must still give the exact value
    counts = m.score_counts(df, ["g"], "score", "label")
    assert m.auc_from_counts(counts, ["g"], buckets=2).first().auc == pytest.approx(6.5 / 9)
    preds = [r.prediction for r in df.select(m.prediction("score").alias("prediction")).collect()]
    assert preds == [0, 0, 0, 0, 1, 1]


def test_binned_auc_close(spark, sf_mid):
    exact = {r.run_id: r.auc for r in mr.roc_auc_by_run(spark, sf_mid).collect()}
    approx = {r.run_id: r.auc for r in mr.approx_roc_auc_by_run(spark, sf_mid).collect()}
    assert exact.keys() == approx.keys()
    for k in exact:
        assert abs(exact[k] - approx[k]) <= 0.005


def test_score_ranges_are_balanced(spark):
    # Nearly all scores lie in a thousandth of the range, as those of a rare class do.
    rows = spark.range(4000).select(F.lit("a").alias("run_id"), F.when(F.col("id") < 3900, F.col("id") / 4e6).otherwise(
        F.col("id") / 4000).alias("score"), (F.col("id") % 7 == 0).cast("int").alias("label"))
    counts = m.score_counts(rows, ["run_id"], "score", "label")
    ranges = m.score_ranges(counts, ["run_id"], 16)
    sizes = [r["count"] for r in ranges.groupBy("_b").count().collect()]
    assert len(sizes) == 16 and max(sizes) < 2 * 4000 / 16
    scored = [(r.score, r.label) for r in rows.collect()]
    positive, negative = ([s for s, label in scored if label == x] for x in (1, 0))
    wins = sum((p > n) + (p == n) / 2 for p in positive for n in negative)
    for number in (None, 1, 16):
        assert m.auc_from_counts(counts, ["run_id"], number).first().auc == pytest.approx(
            wins / len(positive) / len(negative))
