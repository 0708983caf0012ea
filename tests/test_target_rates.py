import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from clickwise.functions.rates import weighted_rate, confidence_weight
from clickwise.operators.past_rates import attach_past_rates
from clickwise.operators.target_encoding import RateSpec
from clickwise.plans import target_rates as tr
from tests.oracle import assert_same

CASES = [
    (tr.app_target_rate, tr.APP_TARGET_RATE_SQL),
    (tr.device_target_rate, tr.DEVICE_TARGET_RATE_SQL),
    (tr.os_target_rate, tr.OS_TARGET_RATE_SQL),
    (tr.channel_target_rate, tr.CHANNEL_TARGET_RATE_SQL),
    (tr.app_channel_target_rate, tr.APP_CHANNEL_TARGET_RATE_SQL),
    (tr.ip_app_target_rate, tr.IP_APP_TARGET_RATE_SQL),
    (tr.target_rate_features, tr.TARGET_RATE_FEATURES_SQL),
    (tr.requests_target_rate_features, tr.REQUESTS_TARGET_RATE_FEATURES_SQL),
    (tr.past_target_rate_features, tr.PAST_TARGET_RATE_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_rates_match_sql(spark, sf_mid, odd_dir, job, sql):
    for d in (sf_mid, odd_dir):
        assert_same(job(spark, d), sql, d)


def test_leaderboard_order(spark, sf_mid):
    assert_same(tr.app_conversion_leaderboard(spark, sf_mid),
                tr.APP_CONVERSION_LEADERBOARD_SQL, sf_mid, ordered=True)


def test_weight_values(spark):
    df = spark.createDataFrame([(n,) for n in (0, 1, 10, 100, 1000, 100000, 1000000)], "n long")
    got = [r[0] for r in df.select(confidence_weight("n")).collect()]
    assert got[0] is None
    assert [round(x, 6) for x in got[1:]] == [0.0, 0.2, 0.4, 0.6, 1.0, 1.0]


def test_small_groups(spark):
    # apps 10 and 20 of a hand-built table: labels (1, 0, 0, 0) and (1, 1)
    rows = [(10, 1), (10, 0), (10, 0), (10, 0), (20, 1), (20, 1), (30, None), (None, 1)]
    df = spark.createDataFrame(rows, "app int, label int")
    out = {r.app: r for r in df.groupBy("app").agg(
        F.count("label").alias("n"), F.sum("label").alias("s")).select(
        "app", weighted_rate("s", "n").alias("score")).collect()}
    assert math.isclose(out[10].score, 0.25 * math.log(4) / math.log(100000))
    assert math.isclose(out[20].score, 1.0 * math.log(2) / math.log(100000))
    assert out[30].score is None


def test_past_rates_see_only_what_was_known(spark):
    day = [dt.datetime(2026, 3, d) for d in range(1, 6)]
    noon = dt.timedelta(hours=12)
    rows = [  # id, app, click, install, label
        (1, 1, day[0], day[0] + noon, 1), (2, 1, day[0] + noon, day[2], 1), (3, 1, day[0], None, 1), (4, 1, day[0], None, 0),
        (5, 1, day[1], None, None), (6, 1, day[2] + noon, None, 0), (7, 1, day[3], None, 0), (8, 1, None, None, 0),
        (9, None, day[3], None, 0), (10, 2, day[3], None, 0)]
    df = spark.createDataFrame(rows, "id int, app int, click_time timestamp_ntz, attributed_time timestamp_ntz, "
                                     "is_attributed int")
    got = {r.id: r.past for r in attach_past_rates(df, [RateSpec(("app",), "past")], saturation=100).collect()}

    def rate(s, n):
        return pytest.approx(s / n * math.log(n) / math.log(100))
    # The install of click 2 comes at midnight of the third day, so the fourth is the first to know it.
    assert got == {1: 0, 2: 0, 3: 0, 4: 0, 5: rate(1, 4), 6: rate(1, 4), 7: rate(2, 5), 8: None, 9: None, 10: 0}
    later = df.withColumn("is_attributed", F.when(F.col("click_time") < day[2], F.col("is_attributed")).otherwise(1))
    again = {r.id: r.past for r in attach_past_rates(later, [RateSpec(("app",), "past")], saturation=100).collect()}
    assert {i: again[i] for i in range(1, 7)} == {i: got[i] for i in range(1, 7)}
