"""Physical-plan properties that matter at scale."""

import contextlib
import io

import pytest

from clickwise.plans import click_features, click_log, exploration, model_runs, target_rates


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


JOBS = [
    target_rates.app_conversion_leaderboard, target_rates.target_rate_features,
    target_rates.ip_app_target_rate, click_features.click_group_statistics,
    click_log.hourly_click_volume, click_log.duplicate_click_report,
    exploration.describe_click_columns, model_runs.roc_auc_by_run, model_runs.threshold_sweep,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian(spark, sf_small, job):
    plan = plan_of(job(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_filter_reaches_scan(spark, sf_small):
    plan = plan_of(click_log.positive_clicks(spark, sf_small))
    assert "PushedFilters: [IsNotNull(is_attributed), EqualTo(is_attributed,1)]" in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = plan_of(click_features.channel_app_stats(spark, sf_small))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all(r.strip() == "ReadSchema: struct<app:int,channel:int>" for r in read)


def test_statistics_aggregate_partially(spark, sf_small):
    plan = plan_of(target_rates.ip_app_target_rate(spark, sf_small))
    assert "partial_count" in plan and "partial_sum" in plan
