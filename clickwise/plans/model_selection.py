"""Choosing features and settings of the click classifier on days that it wasn't trained on.

Both jobs fit several classifiers on one stored sample and score the held-out rows with all of
them in one pass, so the log is read and its statistics are built once, however many fits there
are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import combinations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.calendar import CALENDAR_COLUMNS, calendar_parts
from clickwise.operators import metrics, sampling
from clickwise.operators.assembling import assemble_block
from clickwise.operators.group_stats import RECIPE_STAT_COLUMNS, RECIPE_STAT_SPECS, partitioned_group_statistics
from clickwise.operators.scaling import apply_min_max, fit_min_max
from clickwise.operators.target_encoding import (
    CATEGORY_RATE_SPECS, all_present, attach_target_rates, fit_target_rates,
)
from clickwise.plans.recipe import CATEGORY_COLUMNS, RATE_COLUMNS, apply_recipe, fit_recipe
from clickwise.plans.resampling import ROW_KEY, labelled_clicks
from clickwise.plans.training import LABEL, SEED, assemble, holdout_split, rebalance
from clickwise.session import cut_lineage

FEATURE_BLOCKS = {"calendar": CALENDAR_COLUMNS, "scores": RATE_COLUMNS, "statistics": RECIPE_STAT_COLUMNS}


def fit_logistic(rows: DataFrame, features: str, strength: float = 0.0, max_iter: int = 10) -> LogisticRegressionModel:
    """A logistic classifier on one vector column, with an L2 penalty of ``strength``."""
    lr = LogisticRegression(featuresCol=features, labelCol=LABEL, maxIter=max_iter, regParam=strength,
                            elasticNetParam=0.0, fitIntercept=True)
    return lr.fit(rows)


def compare_aucs(rows: DataFrame, models: Mapping[str, LogisticRegressionModel]) -> dict[str, float | None]:
    """The exact area under the ROC curve of each model over the same rows; None without both classes.

    The rows are scored once and the scores stored. Each task then counts the scores of one model only,
    as it keeps every distinct score in memory."""
    columns = {name: f"_probability{i}" for i, name in enumerate(models)}
    for name, column in columns.items():
        rows = models[name].setPredictionCol("").setRawPredictionCol("").setProbabilityCol(column).transform(rows)
    stored = cut_lineage(rows.select(LABEL, *[vector_to_array(c)[1].alias(c) for c in columns.values()]))
    scored = reduce(DataFrame.unionByName, [
        stored.select(LABEL, F.lit(name).alias("model"), F.col(c).alias("probability")) for name, c in columns.items()])
    found = {r.model: r.auc for r in metrics.exact_auc(scored, ["model"], "probability", LABEL).collect()}
    return {name: found.get(name) for name in models}


def holdout_feature_ablation(spark: SparkSession, base_dir: str, train_from: str = "2026-03-02",
                             test_day: str = "2026-03-05") -> DataFrame:
    """Quality on ``test_day`` of a classifier for every combination of feature blocks.

    All of them learn from the same sample of the days before and are measured on the same rows."""
    def blocks_of(features: DataFrame) -> DataFrame:
        for name, columns in FEATURE_BLOCKS.items():
            features = assemble_block(features, columns, f"_{name}")
        return cut_lineage(features.select(LABEL, *[f"_{name}" for name in FEATURE_BLOCKS]))

    chosen = [c for size in range(1, len(FEATURE_BLOCKS) + 1) for c in combinations(FEATURE_BLOCKS, size)]
    vectors = {"+".join(c): array_to_vector(F.concat(*[f"_{name}" for name in c])) for c in chosen}
    train_rows, test_rows = holdout_split(spark, base_dir, train_from, test_day)
    features, recipe = fit_recipe(rebalance(train_rows))
    sample, tested = blocks_of(features), blocks_of(apply_recipe(test_rows, recipe))
    models = {name: fit_logistic(sample.select(LABEL, vector.alias(name)), name) for name, vector in vectors.items()}
    aucs = compare_aucs(tested.withColumns(vectors), models)
    positives = tested.where(F.col(LABEL) == 1).count()
    return spark.createDataFrame(
        [("+".join(c), sum(len(FEATURE_BLOCKS[b]) for b in c), positives, aucs["+".join(c)]) for c in chosen],
        "blocks string, features int, positives bigint, auc double")


def backtest_click_model(spark: SparkSession, base_dir: str, strengths: Sequence[float] = (0.0, 0.01, 0.1)) -> DataFrame:
    """Quality of each day's clicks under classifiers that saw earlier days only, for several
    strengths of the L2 penalty; ``chosen`` marks the strength with the highest mean.

    A click's group statistics come from its own day, so they are built once for all days. Target
    scores, the balanced sample and the scalers are fitted anew for each day on the days before."""
    clicks = labelled_clicks(spark, base_dir).where(all_present(["click_time", *CATEGORY_COLUMNS]))
    dated = clicks.withColumns(calendar_parts("click_time")).withColumn("click_day", F.to_date("click_time"))
    by_day = [replace(spec, keys=(*spec.keys, "click_day")) for spec in RECIPE_STAT_SPECS]
    features = cut_lineage(partitioned_group_statistics(dated, by_day, "ip"))
    positives = dict(features.groupBy("click_day").agg(F.count(F.when(F.col(LABEL) == 1, 1))).orderBy("click_day").collect())

    results = []
    for day in list(positives)[1:]:
        past, tested = (features.where(F.col("click_day") < day), features.where(F.col("click_day") == day))
        aucs = _aucs_of_day(past, tested, strengths)
        results += [(day, strength, positives[day], aucs[str(strength)]) for strength in strengths]

    def mean_auc(strength: float) -> float:
        known = [auc for _, s, _, auc in results if s == strength and auc is not None]
        return sum(known) / len(known) if known else 0.0
    best = max(sorted(strengths), key=mean_auc)
    return spark.createDataFrame([(*r, r[1] == best) for r in results],
                                 "day date, strength double, positives bigint, auc double, chosen boolean")


def _aucs_of_day(past: DataFrame, tested: DataFrame, strengths: Sequence[float]) -> dict[str, float | None]:
    none = dict.fromkeys(map(str, strengths))
    if past.select(LABEL).distinct().count() < 2:
        return none
    rates = fit_target_rates(past, CATEGORY_RATE_SPECS, LABEL)
    drawn = cut_lineage(sampling.downsample_majority(past, LABEL, SEED, ROW_KEY))
    if drawn.select(LABEL).distinct().count() < 2:
        return none
    bounds = fit_min_max(drawn, [*CALENDAR_COLUMNS, *RECIPE_STAT_COLUMNS])

    def vectors(rows: DataFrame) -> DataFrame:
        return assemble(apply_min_max(attach_target_rates(rows, rates, unseen=0.0), bounds)).select(LABEL, "features")
    sample = cut_lineage(vectors(drawn))
    return compare_aucs(vectors(tested), {str(s): fit_logistic(sample, "features", s) for s in strengths})
