import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickwise.sources.tables import AD_CLICKS_SCHEMA, CLICK_COLUMNS
from clickwise.streaming import jobs
from clickwise.streaming.sources import click_stream

T = dt.datetime


def _row(cid, ip, app, click, label, ingest):
    return (cid, ip, app, 1, 1, 5, click, None, label, ingest)


# Made-up arrivals in ingest order: a replay, a row two hours past its hour (on time), a row
# just past the limit (late), a NULL click time and a NULL label.
BATCHES = [
    [_row(1, 10, 7, T(2026, 3, 2, 9, 10), 0, T(2026, 3, 2, 9, 11)),
     _row(2, 10, 8, T(2026, 3, 2, 9, 20), 1, T(2026, 3, 2, 9, 21)),
     _row(2, 10, 8, T(2026, 3, 2, 9, 20), 1, T(2026, 3, 2, 9, 21))],
    [_row(3, 11, 7, T(2026, 3, 2, 9, 30), 0, T(2026, 3, 2, 12, 0)),
     _row(4, 11, 7, T(2026, 3, 2, 9, 40), 0, T(2026, 3, 2, 12, 0, 1)),
     _row(5, 12, 9, None, 0, T(2026, 3, 2, 12, 5))],
    [_row(6, 10, 7, T(2026, 3, 2, 13, 0), None, T(2026, 3, 2, 13, 1)),
     _row(1, 10, 7, T(2026, 3, 2, 9, 10), 0, T(2026, 3, 2, 9, 11))],
]


def _land(spark, landing, batch):
    spark.createDataFrame(batch, AD_CLICKS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _run(spark, tmp_path, start, name):
    landing, out, ckpt = (str(tmp_path / f"{name}-{x}") for x in ("landing", "out", "ckpt"))
    for i, batch in enumerate(BATCHES):
        _land(spark, landing, batch)
        if i != 1:
            start(click_stream(spark, landing, 1), out, ckpt).awaitTermination()
    return out


def test_land_and_dedupe(spark, tmp_path):
    out = _run(spark, tmp_path, jobs.start_land_clicks, "land")
    landed = jobs.read_landed(spark, out)
    assert landed.count() == 8 and landed.where(F.col("click_date").isNull()).count() == 1
    out = _run(spark, tmp_path, jobs.start_dedupe_clicks, "dedupe")
    assert sorted(r.click_id for r in spark.read.parquet(out).collect()) == [1, 2, 3, 4, 5, 6]


def test_hourly_with_late_rows(spark, tmp_path):
    out = _run(spark, tmp_path, jobs.start_hourly_clicks, "hourly")
    got = {r.hour_start: (r.clicks, r.conversions, r.dropped_late)
           for r in jobs.read_hourly_clicks(spark, out).collect()}
    assert got == {T(2026, 3, 2, 9): (5, 2, 1), T(2026, 3, 2, 13): (1, 0, 0)}


def test_ip_hourly_counts(spark, tmp_path):
    out = _run(spark, tmp_path, jobs.start_ip_hourly_counts, "iph")
    got = {(r.ip, r.hour_start): (r.clicks, r.apps) for r in jobs.read_ip_hourly_counts(spark, out).collect()}
    assert got == {(10, T(2026, 3, 2, 9)): (4, 2), (11, T(2026, 3, 2, 9)): (1, 1), (10, T(2026, 3, 2, 13)): (1, 1)}


def test_running_totals(spark, tmp_path):
    out = _run(spark, tmp_path, jobs.start_label_distribution, "labels")
    got = {r.is_attributed: r.rows for r in jobs.read_label_distribution(spark, out).collect()}
    assert got == {0: 5, 1: 2, None: 1}
    out = _run(spark, tmp_path, jobs.start_app_conversion_rates, "apps")
    got = {r.app: (r.clicks, r.n, r.conversions) for r in jobs.read_app_conversion_rates(spark, out).collect()}
    assert got == {7: (5, 4, 0), 8: (2, 2, 2), 9: (1, 1, 0)}


def test_columns(spark, tmp_path):
    out = _run(spark, tmp_path, jobs.start_land_clicks, "cols")
    assert jobs.read_landed(spark, out).columns == CLICK_COLUMNS + ["click_date"]


def test_batch_writer_skips_replays_and_ignores_uncommitted(spark, tmp_path):
    from clickwise.streaming.sinks import BatchTableWriter, read_batches
    path = str(tmp_path / "batches")
    writer = BatchTableWriter(path)
    first = spark.createDataFrame([(1, 10)], "k int, v int")
    writer(first, 0)
    writer(spark.createDataFrame([(1, 99)], "k int, v int"), 0)  # a replay of batch 0
    writer(spark.createDataFrame([(2, 20)], "k int, v int"), 1)
    # an attempt whose commit was never recorded, as after a crash mid-batch
    spark.createDataFrame([(3, 30)], "k int, v int").write.parquet(f"{path}/batch_id=2/attempt=aleftover")
    got = sorted((r.batch_id, r.k, r.v) for r in read_batches(spark, path).collect())
    assert got == [(0, 1, 10), (1, 2, 20)]


@pytest.mark.parametrize("start", [jobs.start_dedupe_clicks, jobs.start_ip_hourly_counts])
def test_state_is_not_gone_through_without_arrivals(spark, tmp_path, start):
    landing, setting = str(tmp_path / "landing"), spark.conf.get(jobs.EMPTY_BATCHES)
    _land(spark, landing, BATCHES[0])
    query = start(click_stream(spark, landing), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert [progress.numInputRows > 0 for progress in query.recentProgress] == [True]
    assert spark.conf.get(jobs.EMPTY_BATCHES) == setting


def test_dedupe_finds_replays_without_keeping_ids_in_memory(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "checkpoint"))
    # made-up replay of click 2, 47 hours after its delivery
    late_replay = [_row(2, 10, 8, T(2026, 3, 2, 9, 20), 1, T(2026, 3, 4, 8, 21)),
                   _row(7, 10, 8, T(2026, 3, 4, 8, 20), 0, T(2026, 3, 4, 8, 22))]
    for batch in (BATCHES[0], late_replay):
        _land(spark, landing, batch)
        query = jobs.start_dedupe_clicks(click_stream(spark, landing), out, checkpoint)
        query.awaitTermination()
        assert query.lastProgress.stateOperators == []
    found = jobs.read_deduped(spark, out)
    assert found.columns == CLICK_COLUMNS
    assert sorted(r.click_id for r in found.collect()) == [1, 2, 7]
