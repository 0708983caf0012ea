"""Ingest of raw click feed lines: typed valid rows, quarantined rejects, per-file summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.session import run_output_dir
from clickwise.sources import feed
from clickwise.sources.tables import read_table


def ingest_click_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse feed lines by each file's header, write valid rows and the quarantine in one
    pass, and return the valid rows as stored."""
    lines = read_table(spark, base_dir, "click_csv_lines")
    return feed.valid_clicks(feed.ingest_feed(lines, run_output_dir(spark, "ingest_click_csv")))


def quarantine_click_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines the ingest rejects, with the reason and the original text."""
    lines = read_table(spark, base_dir, "click_csv_lines")
    return feed.rejected_lines(feed.classify_feed_lines(lines))


def csv_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed file: header and counts of all, valid, rejected and skipped lines."""
    lines = read_table(spark, base_dir, "click_csv_lines")
    return feed.file_summary(lines, feed.classify_feed_lines(lines))


_CLASSIFIED_SQL = r"""
WITH h AS (
  SELECT file_name, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS header
  FROM click_csv_lines WHERE line_no = 1),
hn AS (SELECT file_name, header, list_transform(string_split(header, ','), lambda x: trim(x)) AS names FROM h),
b AS (
  SELECT l.file_name, l.line_no, l.line, hn.header, hn.names,
         regexp_replace(l.line, '\r$', '') AS text
  FROM click_csv_lines l JOIN hn USING (file_name) WHERE l.line_no > 1),
f AS (
  SELECT *, list_transform(string_split(text, ','), lambda x: regexp_replace(trim(x), '^"(.*)"$', '\1')) AS fields
  FROM b),
v AS (
  SELECT *,
    CASE WHEN list_position(names, 'click_id') > 0 THEN fields[list_position(names, 'click_id')] END AS r_click_id,
    CASE WHEN list_position(names, 'ip') > 0 THEN fields[list_position(names, 'ip')] END AS r_ip,
    CASE WHEN list_position(names, 'app') > 0 THEN fields[list_position(names, 'app')] END AS r_app,
    CASE WHEN list_position(names, 'device') > 0 THEN fields[list_position(names, 'device')] END AS r_device,
    CASE WHEN list_position(names, 'os') > 0 THEN fields[list_position(names, 'os')] END AS r_os,
    CASE WHEN list_position(names, 'channel') > 0 THEN fields[list_position(names, 'channel')] END AS r_channel,
    CASE WHEN list_position(names, 'click_time') > 0 THEN fields[list_position(names, 'click_time')] END AS r_click_time,
    CASE WHEN list_position(names, 'attributed_time') > 0 THEN fields[list_position(names, 'attributed_time')] END AS r_attributed_time,
    CASE WHEN list_position(names, 'is_attributed') > 0 THEN fields[list_position(names, 'is_attributed')] END AS r_is_attributed
  FROM f),
c AS (
  SELECT *,
    CASE WHEN text = '' OR text = header THEN 'skipped'
         WHEN len(fields) <> len(names) THEN 'rejected'
         WHEN coalesce(r_ip, '') = '' OR coalesce(r_click_time, '') = '' OR coalesce(r_is_attributed, '') = '' THEN 'rejected'
         WHEN NOT (
              (coalesce(r_ip, '') = '' OR (regexp_full_match(r_ip, '[0-9]+') AND TRY_CAST(r_ip AS HUGEINT) <= 2147483647))
          AND (coalesce(r_app, '') = '' OR (regexp_full_match(r_app, '[0-9]+') AND TRY_CAST(r_app AS HUGEINT) <= 2147483647))
          AND (coalesce(r_device, '') = '' OR (regexp_full_match(r_device, '[0-9]+') AND TRY_CAST(r_device AS HUGEINT) <= 2147483647))
          AND (coalesce(r_os, '') = '' OR (regexp_full_match(r_os, '[0-9]+') AND TRY_CAST(r_os AS HUGEINT) <= 2147483647))
          AND (coalesce(r_channel, '') = '' OR (regexp_full_match(r_channel, '[0-9]+') AND TRY_CAST(r_channel AS HUGEINT) <= 2147483647))
          AND (coalesce(r_click_id, '') = '' OR (regexp_full_match(r_click_id, '[0-9]+') AND TRY_CAST(r_click_id AS HUGEINT) <= 9223372036854775807))
          AND regexp_full_match(r_click_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND try_strptime(r_click_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND TRY_CAST(substr(r_click_time, 18, 2) AS INT) < 60
          AND (coalesce(r_attributed_time, '') = '' OR (
                regexp_full_match(r_attributed_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                AND try_strptime(r_attributed_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
                AND TRY_CAST(substr(r_attributed_time, 18, 2) AS INT) < 60))
          AND r_is_attributed IN ('0', '1')) THEN 'rejected'
         ELSE 'valid' END AS status,
    CASE WHEN text = '' OR text = header THEN NULL
         WHEN len(fields) <> len(names) THEN 'field_count'
         WHEN coalesce(r_ip, '') = '' OR coalesce(r_click_time, '') = '' OR coalesce(r_is_attributed, '') = '' THEN 'missing_value'
         ELSE 'bad_value' END AS reason0
  FROM v)"""

INGEST_CLICK_CSV_SQL = _CLASSIFIED_SQL + """
SELECT file_name, line_no, nullif(r_click_id, '')::BIGINT AS click_id, nullif(r_ip, '')::INTEGER AS ip,
       nullif(r_app, '')::INTEGER AS app, nullif(r_device, '')::INTEGER AS device, nullif(r_os, '')::INTEGER AS os,
       nullif(r_channel, '')::INTEGER AS channel, strptime(r_click_time, '%Y-%m-%d %H:%M:%S') AS click_time,
       CASE WHEN coalesce(r_attributed_time, '') <> '' THEN strptime(r_attributed_time, '%Y-%m-%d %H:%M:%S') END AS attributed_time,
       TRY_CAST(r_is_attributed AS INTEGER) AS is_attributed
FROM c WHERE status = 'valid'"""

QUARANTINE_CLICK_CSV_SQL = _CLASSIFIED_SQL + """
SELECT file_name, line_no, line, reason0 AS reason FROM c WHERE status = 'rejected'"""

CSV_FILE_SUMMARY_SQL = _CLASSIFIED_SQL + """
SELECT hn.file_name, hn.header, (count(c.line_no) + 1)::BIGINT AS lines,
       count(*) FILTER (WHERE status = 'valid') AS valid, count(*) FILTER (WHERE status = 'rejected') AS rejected,
       count(*) FILTER (WHERE status = 'skipped') AS skipped
FROM hn LEFT JOIN c USING (file_name) GROUP BY hn.file_name, hn.header"""
