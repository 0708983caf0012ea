import datetime as dt

import pytest

from clickwise.plans import feed_ingest as fi
from clickwise.sources import feed
from tests.oracle import assert_same

CASES = [
    (fi.ingest_click_csv, fi.INGEST_CLICK_CSV_SQL),
    (fi.quarantine_click_csv, fi.QUARANTINE_CLICK_CSV_SQL),
    (fi.csv_file_summary, fi.CSV_FILE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, odd_dir, job, sql):
    for d in (sf_mid, odd_dir):
        assert_same(job(spark, d), sql, d)


def test_hand_built_feed(spark):
    # made-up feed lines covering each rule
    hdr = "﻿app,ip,os,device,channel,click_time,is_attributed,attributed_time,click_id\r"
    body = [
        '7, 12 ,3,1,"0",2026-03-02 10:00:00,1,2026-03-02 11:00:00,99\r',
        "7,12,3,1,0,2026-03-02 10:00:00,0,,\r",
        "7,12,3,1,0,2026-03-02 10:00:00,0\r",
        "7,,3,1,0,2026-03-02 10:00:00,0,,\r",
        "7,12,3,1,0,2026-02-30 10:00:00,0,,\r",
        "7,12,3,1,0,2026-03-02 10:00:60,0,,\r",
        "7,2147483648,3,1,0,2026-03-02 10:00:00,0,,\r",
        "7,12,3,1,0,2026-03-02 10:00:00,2,,\r",
        "7,12,3,1,1e3,2026-03-02 10:00:00,0,,\r",
        "\r",
        hdr.lstrip("﻿"),
        "7,12,3,1,0,2026-03-02 10:00:00,0,,9223372036854775807\r",
        "7,12,3,1,0,2026-03-02 10:00:00,0,,9223372036854775808\r",
    ]
    rows = [("f.csv", 1, hdr)] + [("f.csv", i + 2, t) for i, t in enumerate(body)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.line_no: r for r in feed.classify_feed_lines(lines).collect()}
    assert got[2].status == "valid" and got[2].ip == 12 and got[2].channel == 0 and got[2].click_id == 99
    assert got[2].attributed_time == dt.datetime(2026, 3, 2, 11, 0)
    assert got[3].status == "valid" and got[3].click_id is None and got[3].attributed_time is None
    assert got[4].reason == "field_count"
    assert got[5].reason == "missing_value"
    assert [got[i].reason for i in (6, 7, 8, 9, 10)] == ["bad_value"] * 5
    assert got[11].status == "skipped" and got[12].status == "skipped"
    assert got[13].status == "valid" and got[13].click_id == 9223372036854775807
    assert got[14].reason == "bad_value"
    summary = feed.file_summary(lines, feed.classify_feed_lines(lines)).first()
    assert (summary.lines, summary.valid, summary.rejected, summary.skipped) == (14, 3, 8, 2)
    assert summary.header == hdr.strip("﻿\r")


def test_read_click_csv(spark, tmp_path):
    p = tmp_path / "clicks.csv"
    p.write_text("click_id,ip,app,device,os,channel,click_time,attributed_time,is_attributed\n"
                 "5,1,2,3,4,0,2026-03-02 10:00:00,,0\n")
    r = feed.read_click_csv(spark, str(p)).first()
    assert (r.click_id, r.channel, r.click_time, r.attributed_time) == (5, 0, dt.datetime(2026, 3, 2, 10), None)


def test_read_click_csv_binds_by_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "ip,app,device,os,channel,click_time,attributed_time,is_attributed\n1,2,3,4,0,2026-03-02 10:00:00.25,,0\n")
    (tmp_path / "b.csv").write_text(
        "app,ip,os,device,channel,click_time,is_attributed,attributed_time,click_id\n2,1,4,3,0,2026-03-02 10:00:00,1,,7\n")
    rows = sorted(feed.read_click_csv(spark, str(tmp_path)).collect(), key=lambda r: r.click_id or 0)
    assert [(r.click_id, r.ip, r.app, r.device, r.os, r.is_attributed) for r in rows] == [
        (None, 1, 2, 3, 4, 0), (7, 1, 2, 3, 4, 1)]
    assert rows[0].click_time == dt.datetime(2026, 3, 2, 10, 0, 0, 250000)
    (tmp_path / "c.csv").write_text("ip,app,device,os,channel,when,attributed_time,is_attributed\n")
    with pytest.raises(ValueError, match="c.csv"):
        feed.read_click_csv(spark, str(tmp_path))


@pytest.mark.parametrize("folder", ["with space", "50% + more", "größe"])
def test_read_click_csv_from_folders_with_odd_names(spark, tmp_path, folder):
    (tmp_path / folder).mkdir()
    header = "ip,app,device,os,channel,click_time,attributed_time,is_attributed\n"
    (tmp_path / folder / "a b.csv").write_text(header + "1,2,3,4,0,2026-03-02 10:00:00,,0\n")
    assert feed.read_click_csv(spark, str(tmp_path / folder)).first().app == 2


def test_odd_line_ends_are_rejected(spark):
    # made-up feed lines that end in characters which $ would skip
    time, names = "2026-03-02 10:00:00", "ip,app,device,os,channel,click_time,attributed_time,is_attributed"
    body = [f"1,2,3,4,0,{time},,0\r", f"1,2,3,4,0,{time},,0\r\r", "\r\r", f"12\r,2,3,4,0,{time},,0",
            f"12 ,2,3,4,0,{time},,0", f"1,2,3,4,0,{time}\u0085,,0"]
    lines = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate([names, *body])],
                                  "file_name string, line_no long, line string")
    got = {r.line_no: (r.status, r.reason) for r in feed.classify_feed_lines(lines).collect()}
    assert got == {2: ("valid", None), 3: ("rejected", "bad_value"), 4: ("rejected", "field_count"),
                   **{n: ("rejected", "bad_value") for n in (5, 6, 7)}}


def test_feed_without_valid_lines(spark, tmp_path):
    for rows in ([("f", 1, "ip,app"), ("f", 2, "x")], [("f", 1, "ip,app")]):
        lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
        stored = feed.ingest_feed(lines, str(tmp_path / str(len(rows))))
        assert feed.valid_clicks(stored).count() == 0
