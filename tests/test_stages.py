import datetime as dt

import pytest
from pyspark.sql import functions as F
from clickwise.operators.stages import GroupStatistics, TargetRateEncoder, TargetRateModel
from clickwise.operators.target_encoding import target_rate_features

ROWS = [
    (1, 1, 10, 100, dt.datetime(2026, 3, 2, 9, 0), 1),
    (2, 1, 10, 100, dt.datetime(2026, 3, 2, 11, 0), 0),
    (3, 1, 10, 200, dt.datetime(2026, 3, 3, 13, 0), 0),
    (4, 1, 20, 100, dt.datetime(2026, 3, 3, 9, 0), 1),
    (5, 2, 10, 200, None, 0),
    (6, 2, None, None, dt.datetime(2026, 3, 4, 23, 0), None),
    (6, 2, None, None, dt.datetime(2026, 3, 4, 23, 0), None),
]
SCHEMA = "id int, ip int, app int, channel int, ts timestamp_ntz, label int"


def test_encoder_unseen_and_save(spark, tmp_path):
    train = spark.createDataFrame([(1, 1), (1, 0), (2, 1)], "app int, label int")
    new = spark.createDataFrame([(1,), (3,), (None,)], "app int")
    model = TargetRateEncoder(labelCol="label", groupByCols=["app"], unseenValue=0.0).fit(train)
    got = {r.app: r.cond_app for r in model.transform(new).collect()}
    assert got[3] == 0.0 and got[None] is None and got[1] > 0
    path = str(tmp_path / "enc")
    model.save(path)
    again = TargetRateModel.load(spark, path)
    assert {r.app: r.cond_app for r in again.transform(new).collect()} == got


def test_unknown_statistic_fails(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    with pytest.raises(ValueError):
        GroupStatistics(inputCol="channel", prefix="x", groupByCols="ip", statistics=["median"]).transform(df)
