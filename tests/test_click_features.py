import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickwise.functions.calendar import calendar_parts
from clickwise.plans import click_features as cf
from tests.oracle import assert_same

CASES = [
    (cf.click_calendar_features, cf.CLICK_CALENDAR_FEATURES_SQL),
    (cf.scaled_calendar_features, cf.SCALED_CALENDAR_FEATURES_SQL),
    (cf.click_group_statistics, cf.CLICK_GROUP_STATISTICS_SQL),
    (cf.ip_app_stats, cf.IP_APP_STATS_SQL),
    (cf.ip_app_channel_day_stats, cf.IP_APP_CHANNEL_DAY_STATS_SQL),
    (cf.ip_app_os_hour_stats, cf.IP_APP_OS_HOUR_STATS_SQL),
    (cf.app_channel_stats, cf.APP_CHANNEL_STATS_SQL),
    (cf.channel_app_stats, cf.CHANNEL_APP_STATS_SQL),
    (cf.ip_day_hour_stats, cf.IP_DAY_HOUR_STATS_SQL),
    (cf.ip_device_os_app_distinct, cf.IP_DEVICE_OS_APP_DISTINCT_SQL),
    (cf.ip_distinct_profile, cf.IP_DISTINCT_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, odd_dir, job, sql):
    for d in (sf_mid, odd_dir):
        assert_same(job(spark, d), sql, d)


def test_calendar_edges(spark):
    rows = [(dt.datetime(2017, 11, 7, 9, 30, 38, 900000),), (dt.datetime(2021, 1, 3, 23, 59, 59),),
            (dt.datetime(2024, 2, 29, 12, 0, 0),), (dt.datetime(2024, 12, 30, 0, 0, 0),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = [tuple(r) for r in df.select(*[e.alias(n) for n, e in calendar_parts("ts").items()]).collect()]
    assert got == [(7, 9, 30, 38, 311, 3, 45), (3, 23, 59, 59, 3, 1, 53), (29, 12, 0, 0, 60, 5, 9),
                   (30, 0, 0, 0, 365, 2, 1), (None,) * 7]


def test_assembled_blocks_match_their_columns(spark, odd_dir):
    rows = {}
    got = cf.assemble_click_features(spark, odd_dir)
    assert [t for _, t in got.dtypes] == ["bigint", "int", *["array<double>"] * 3]
    for r in got.collect():
        rows[r.click_id] = r
        assert (len(r.dt_cols), len(r.cond_cols), len(r.st_cols)) == (7, 4, 18)
    dates = {r[0]: list(map(float, r[1:])) for r in cf.click_calendar_features(spark, odd_dir).collect() if r.dt_day}
    assert rows and all(r.dt_cols == dates[i] for i, r in rows.items())
    complete = spark.read.parquet(f"{odd_dir}/ad_clicks.parquet").dropna(
        subset=["is_attributed", "click_time", "app", "device", "os", "channel"])
    assert got.count() == complete.count()


def test_missing_values_per_block(spark, odd_dir):
    clicks = spark.read.parquet(f"{odd_dir}/ad_clicks.parquet").where("is_attributed IS NOT NULL")
    kept = cf.assemble_click_features(spark, odd_dir, "keep", "keep", "keep")
    assert kept.count() == clicks.count()
    for column, block in (("click_time", "dt_cols"), ("channel", "cond_cols"), ("channel", "st_cols")):
        assert kept.where(F.exists(block, F.isnan)).count() >= clicks.where(F.col(column).isNull()).count() > 0
    # Rows without a category have no score and, once kept, no statistic either.
    for modes, name in ((("error",), "dt_day"), (("skip", "error"), "cond_"), (("skip", "keep"), "st_cols")):
        with pytest.raises(Exception, match=name):
            cf.assemble_click_features(spark, odd_dir, *modes).collect()
    with pytest.raises(ValueError, match="drop"):
        cf.assemble_click_features(spark, odd_dir, "drop")
