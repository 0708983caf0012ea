from datetime import datetime

import pytest

from clickwise.operators.dedupe import duplicate_report, keep_first
from clickwise.plans import click_log as cl
from tests.oracle import assert_same

CASES = [
    (cl.label_distribution, cl.LABEL_DISTRIBUTION_SQL, False),
    (cl.positive_clicks, cl.POSITIVE_CLICKS_SQL, False),
    (cl.daily_label_distribution, cl.DAILY_LABEL_DISTRIBUTION_SQL, False),
    (cl.hourly_click_volume, cl.HOURLY_CLICK_VOLUME_SQL, False),
    (cl.app_hour_conversion_rates, cl.APP_HOUR_CONVERSION_RATES_SQL, False),
    (cl.late_arrival_report, cl.LATE_ARRIVAL_REPORT_SQL, False),
    (cl.feature_row_attrition, cl.FEATURE_ROW_ATTRITION_SQL, False),
    (cl.top_apps, cl.TOP_APPS_SQL, True),
    (cl.top_devices, cl.TOP_DEVICES_SQL, True),
    (cl.top_ips_by_clicks, cl.TOP_IPS_BY_CLICKS_SQL, True),
    (cl.first_clicks, cl.FIRST_CLICKS_SQL, True),
    (cl.duplicate_click_report, cl.DUPLICATE_CLICK_REPORT_SQL, False),
    (cl.dedupe_click_log, cl.DEDUPE_CLICK_LOG_SQL, False),
    (cl.attribution_lag_by_app, cl.ATTRIBUTION_LAG_BY_APP_SQL, False),
    (cl.ip_click_bursts, cl.IP_CLICK_BURSTS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, odd_dir, job, sql, ordered):
    for d in (sf_mid, odd_dir):
        assert_same(job(spark, d), sql, d, ordered=ordered)


def test_duplicates_hand_case(spark):
    rows = [(1, 5, None), (1, 5, None), (2, 3, 4), (2, 3, None), (3, 1, 1)]
    df = spark.createDataFrame(rows, "id int, a int, b int")
    got = {r.id: (r.deliveries, r.identical) for r in duplicate_report(df, "id").collect()}
    assert got == {1: (2, True), 2: (2, False)}


def test_keep_first_nulls_last(spark):
    rows = [(1, 10, None), (1, 10, 3), (1, 11, 1), (2, 5, None)]
    df = spark.createDataFrame(rows, "id int, t int, v int")
    got = sorted(tuple(r) for r in keep_first(df, "id", ["t"]).collect())
    assert got == [(1, 10, 3), (2, 5, None)]


def test_burst_minute_is_found(spark, tmp_path):
    # Clicks made up for the test: address 1 has one minute of 60 clicks among quiet ones,
    # address 2 clicks evenly, address 3 stays below the least number of clicks.
    minutes = {1: [60] + [1] * 9, 2: [12] * 5, 3: [9] + [1] * 9}
    rows = [(ip, datetime(2017, 11, 7, 10, minute, second)) for ip, counts in minutes.items()
            for minute, n in enumerate(counts) for second in range(n)]
    (spark.createDataFrame(rows, "ip int, click_time timestamp_ntz")
     .write.parquet(str(tmp_path / "ad_clicks.parquet")))
    got = [tuple(r) for r in cl.ip_click_bursts(spark, str(tmp_path)).collect()]
    assert got == [(1, 69, 10, 6.9, 60, 1)]


def test_duplicate_report_compares_only_rows_of_repeated_ids(spark):
    rows = [(1, 5, None), (1, 5, None), (2, 5, 6), (2, None, 6), (3, 7, 8), (None, 1, 1), (None, 1, 1)]
    report = duplicate_report(spark.createDataFrame(rows, "id int, a int, b int"), "id")
    assert {tuple(r) for r in report.collect()} == {(1, 2, True), (2, 2, False), (None, 2, True)}
    assert "LeftSemi" in report._jdf.queryExecution().optimizedPlan().toString()
