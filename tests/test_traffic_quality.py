import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickwise.operators.sequences import sequence_features
from clickwise.plans import traffic_quality as tq
from tests.oracle import assert_same

CASES = [
    (tq.click_sequence_features, tq.CLICK_SEQUENCE_FEATURES_SQL),
    (tq.source_conversion_shortfall, tq.SOURCE_CONVERSION_SHORTFALL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, odd_dir, job, sql):
    for d in (sf_mid, odd_dir):
        assert_same(job(spark, d), sql, d)


@pytest.mark.parametrize("segments", [None, 1, 7, 40])
def test_long_sequences_join_across_segments(spark, segments):
    start = dt.datetime(2026, 3, 2)
    # Group 1 has most rows, many of them at the same moment; every fifth row is delivered twice.
    rows = [(i, 1 if i % 10 else i % 7, start + dt.timedelta(seconds=(i * 37 % 90) / 4)) for i in range(600)]
    rows += [(1000, None, start), (1001, 1, None), (1001, 1, None)]
    df = spark.createDataFrame(rows + rows[::5], "id int, k int, at timestamp_ntz").repartition(5)
    got = {r.id: tuple(r)[1:] for r in sequence_features(df, ["k"], "at", "id", segments).collect()}
    want = {1000: (None,) * 3, 1001: (None,) * 3}
    for group in {k for _, k, _ in rows if k is not None}:
        own = sorted((at, i) for i, k, at in rows if k == group and at is not None)
        for n, (at, i) in enumerate(own):
            want[i] = (n, (at - own[n - 1][0]).total_seconds() if n else None,
                       (own[n + 1][0] - at).total_seconds() if n + 1 < len(own) else None)
    assert got == want and len(got) == 602


def test_expected_installs_add_up(spark, sf_mid):
    total = tq.source_conversion_shortfall(spark, sf_mid).where("kind = 'ip'").agg(
        F.sum("expected"), F.sum("conversions")).first()
    assert total[0] == pytest.approx(total[1])


def test_empty_log(spark, tmp_path, sf_small):
    spark.read.parquet(f"{sf_small}/ad_clicks.parquet").limit(0).write.parquet(str(tmp_path / "ad_clicks.parquet"))
    assert tq.click_sequence_features(spark, str(tmp_path)).count() == 0
    assert tq.source_conversion_shortfall(spark, str(tmp_path)).count() == 0
