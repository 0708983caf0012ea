import datetime as dt
import os

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from clickwise.plans import model_selection as ms
from tests.oracle import duck

COMPLETE = "is_attributed IS NOT NULL AND app IS NOT NULL AND device IS NOT NULL AND os IS NOT NULL AND channel IS NOT NULL"


def test_every_combination_of_blocks(spark, sf_mid):
    big = os.path.join(os.path.dirname(sf_mid), "sf0.1")
    rows = {r.blocks: r for r in ms.holdout_feature_ablation(spark, big).collect()}
    assert {b: r.features for b, r in rows.items()} == {
        "calendar": 7, "scores": 4, "statistics": 18, "calendar+scores": 11, "calendar+statistics": 25,
        "scores+statistics": 22, "calendar+scores+statistics": 29}
    positives = duck(f"SELECT sum(is_attributed) n FROM ad_clicks WHERE click_time::DATE = '2026-03-05' AND {COMPLETE}", big)
    assert {r.positives for r in rows.values()} == {int(positives.n[0])}
    assert rows["scores"].auc >= 0.8 and all(0.3 < r.auc < 1 for r in rows.values())


def test_a_task_counts_the_scores_of_one_model(spark, monkeypatch):
    """Two features that order the rows in opposite ways, and tasks that hold one model's scores each."""
    rows = spark.range(40).select(
        (F.col("id") >= 30).cast("int").alias(ms.LABEL), array_to_vector(F.array(F.col("id") % 37 / 1.0)).alias("up"),
        array_to_vector(F.array(-(F.col("id") % 37) / 1.0)).alias("down"))
    up = ms.fit_logistic(rows, "up", 0.1)
    counted, exact_auc = [], ms.metrics.exact_auc
    monkeypatch.setattr(ms.metrics, "exact_auc", lambda df, *args: counted.append(df) or exact_auc(df, *args))
    aucs = ms.compare_aucs(rows, {"same": up, "reversed": up.copy().setFeaturesCol("down")})
    pairs = [(p % 37 > n % 37) for p in range(30, 40) for n in range(30)]
    ties = sum(p % 37 == n for p in range(30, 40) for n in range(30)) / 2
    assert aucs["same"] == pytest.approx((sum(pairs) + ties) / 300)
    assert aucs["reversed"] == pytest.approx(1 - aucs["same"])
    held = counted[0].groupBy(F.spark_partition_id()).agg(F.count_distinct("model").alias("models")).collect()
    assert held and {r.models for r in held} == {1}


def test_backtest(spark, sf_mid):
    big = os.path.join(os.path.dirname(sf_mid), "sf0.1")
    rows = ms.backtest_click_model(spark, big).collect()
    days = duck(f"SELECT click_time::DATE AS day, sum(is_attributed) n FROM ad_clicks WHERE {COMPLETE} "
                "AND click_time IS NOT NULL GROUP BY 1 ORDER BY 1", big)
    wanted = {(d.date(), s): int(n) for d, n in list(zip(days.day, days.n))[1:] for s in (0.0, 0.01, 0.1)}
    assert {(r.day, r.strength): r.positives for r in rows} == wanted
    assert all(r.auc >= 0.75 for r in rows if r.positives >= 500)
    means = {s: sum(r.auc for r in rows if r.strength == s) for s in (0.0, 0.01, 0.1)}
    assert {r.strength for r in rows if r.chosen} == {max(means, key=means.get)}


def test_days_without_one_class(spark, odd_dir, tmp_path):
    # The first day keeps no install, so the second has nothing to learn from; the third has none to find.
    clicks, day = spark.read.parquet(f"{odd_dir}/ad_clicks.parquet"), F.to_date("click_time")
    first, third = dt.date(2026, 3, 2), dt.date(2026, 3, 4)
    label = F.when(day.isin(first, third), 0 * F.col("is_attributed")).otherwise(F.col("is_attributed"))
    clicks.withColumn("is_attributed", label).write.parquet(str(tmp_path / "ad_clicks.parquet"))
    aucs = {(r.day.day, r.strength): r.auc for r in ms.backtest_click_model(spark, str(tmp_path), [0.1]).collect()}
    assert aucs[3, 0.1] is None and aucs[4, 0.1] is None and aucs[5, 0.1] > 0
