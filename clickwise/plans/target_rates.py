"""Confidence-weighted conversion scores per category, per category pair and per row.

Which apps (devices, OS versions, channels, address-app pairs) convert best once thin
groups are discounted? Each job is one partial-plus-final aggregation over the click log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators.past_rates import attach_past_rates
from clickwise.operators.target_encoding import (
    CATEGORY_RATE_SPECS, attach_target_rates, fit_target_rates, load_rate_tables, save_rate_tables,
    target_rate_features as attach_own_rates, target_rate_table,
)
from clickwise.session import run_output_dir
from clickwise.sources.tables import read_table


def _rate_report(spark: SparkSession, base_dir: str, keys: list[str]) -> DataFrame:
    clicks = read_table(spark, base_dir, "ad_clicks")
    return target_rate_table(clicks, keys).select(*keys, "clicks", "conversions", "score")


def app_target_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of each app: clicks, conversions and the confidence-weighted rate."""
    return _rate_report(spark, base_dir, ["app"])


def device_target_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of each device type."""
    return _rate_report(spark, base_dir, ["device"])


def os_target_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of each OS version."""
    return _rate_report(spark, base_dir, ["os"])


def channel_target_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of each publisher channel (0 is a real channel)."""
    return _rate_report(spark, base_dir, ["channel"])


def app_channel_target_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of each (app, channel) pair."""
    return _rate_report(spark, base_dir, ["app", "channel"])


def ip_app_target_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of each (address, app) pair, the hot gateway address included.

    Partial aggregation folds the gateway's rows per task before the shuffle, so its
    groups never gather raw rows in one task.
    """
    return _rate_report(spark, base_dir, ["ip", "app"])


def app_conversion_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apps ranked by confidence-weighted conversion score, with clicks, conversions and
    the number of distinct channels that carry them. Highest score first, NULL last, ties
    by app."""
    clicks = read_table(spark, base_dir, "ad_clicks")
    rates = target_rate_table(clicks, ["app"])
    channels = (
        clicks.where(F.col("app").isNotNull())
        .groupBy("app").agg(F.count_distinct("channel").alias("channels"))
    )
    return (
        rates.join(channels, "app")
        .select("app", "clicks", "conversions", "channels", "score")
        .orderBy(F.desc_nulls_last("score"), F.asc("app"))
    )


def target_rate_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click with the scores of its app, device, os and channel groups."""
    clicks = read_table(spark, base_dir, "ad_clicks").select(
        "click_id", "app", "device", "os", "channel", "is_attributed")
    scored = attach_own_rates(clicks, CATEGORY_RATE_SPECS)
    return scored.select("click_id", *[s.output for s in CATEGORY_RATE_SPECS])


def requests_target_rate_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode unlabelled request clicks with category scores fitted on the labelled log.

    The fitted score tables are persisted and read back, so scoring never recomputes the
    fit; an app (device, os, channel) absent from the log scores 0.
    """
    fitted = fit_target_rates(read_table(spark, base_dir, "ad_clicks"), CATEGORY_RATE_SPECS)
    saved = save_rate_tables(fitted, f"{run_output_dir(spark, 'requests_target_rate_features')}/target_scores")
    requests = read_table(spark, base_dir, "score_requests").select("click_id", "app", "device", "os", "channel")
    encoded = attach_target_rates(requests, load_rate_tables(spark, saved), unseen=0.0)
    return encoded.select("click_id", *[s.output for s in CATEGORY_RATE_SPECS])


def past_target_rate_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click with the scores of its app, device, os and channel as known when its day began:
    labels of earlier days alone, and only installs reported by then."""
    clicks = read_table(spark, base_dir, "ad_clicks").select(
        "click_id", "app", "device", "os", "channel", "click_time", "attributed_time", "is_attributed")
    return attach_past_rates(clicks).select("click_id", *[s.output for s in CATEGORY_RATE_SPECS])


def _score_sql(n: str, s: str) -> str:
    return (f"CASE WHEN {n} > 0 THEN ({s}::DOUBLE / {n}) * "
            f"least(1.0, ln({n}) / ln(100000)) END")


def _rate_sql(keys: list[str]) -> str:
    k = ", ".join(keys)
    where = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    return (
        f"SELECT {k}, count(*) AS clicks, sum(is_attributed)::BIGINT AS conversions, "
        f"{_score_sql('count(is_attributed)', 'sum(is_attributed)')} AS score "
        f"FROM ad_clicks WHERE {where} GROUP BY {k}"
    )


APP_TARGET_RATE_SQL = _rate_sql(["app"])
DEVICE_TARGET_RATE_SQL = _rate_sql(["device"])
OS_TARGET_RATE_SQL = _rate_sql(["os"])
CHANNEL_TARGET_RATE_SQL = _rate_sql(["channel"])
APP_CHANNEL_TARGET_RATE_SQL = _rate_sql(["app", "channel"])
IP_APP_TARGET_RATE_SQL = _rate_sql(["ip", "app"])

APP_CONVERSION_LEADERBOARD_SQL = f"""
SELECT app, count(*) AS clicks, sum(is_attributed)::BIGINT AS conversions,
       count(DISTINCT channel) AS channels,
       {_score_sql('count(is_attributed)', 'sum(is_attributed)')} AS score
FROM ad_clicks WHERE app IS NOT NULL
GROUP BY app
ORDER BY score DESC NULLS LAST, app ASC
"""


def _row_rate_sql(key: str) -> str:
    return (f"(SELECT {key}, {_score_sql('count(is_attributed)', 'sum(is_attributed)')} AS score "
            f"FROM ad_clicks WHERE {key} IS NOT NULL GROUP BY {key})")


TARGET_RATE_FEATURES_SQL = f"""
SELECT c.click_id, a.score AS cond_app, d.score AS cond_device, o.score AS cond_os,
       ch.score AS cond_channel
FROM ad_clicks c
LEFT JOIN {_row_rate_sql('app')} a ON c.app = a.app
LEFT JOIN {_row_rate_sql('device')} d ON c.device = d.device
LEFT JOIN {_row_rate_sql('os')} o ON c.os = o.os
LEFT JOIN {_row_rate_sql('channel')} ch ON c.channel = ch.channel
"""


def _request_rate_sql(key: str) -> str:
    return (f"(SELECT {key}, {_score_sql('count(is_attributed)', 'sum(is_attributed)')} AS score, true AS seen "
            f"FROM ad_clicks WHERE {key} IS NOT NULL GROUP BY {key})")


REQUESTS_TARGET_RATE_FEATURES_SQL = f"""
SELECT r.click_id,
       CASE WHEN r.app IS NULL THEN NULL WHEN a.seen IS NULL THEN 0.0 ELSE a.score END AS cond_app,
       CASE WHEN r.device IS NULL THEN NULL WHEN d.seen IS NULL THEN 0.0 ELSE d.score END AS cond_device,
       CASE WHEN r.os IS NULL THEN NULL WHEN o.seen IS NULL THEN 0.0 ELSE o.score END AS cond_os,
       CASE WHEN r.channel IS NULL THEN NULL WHEN ch.seen IS NULL THEN 0.0 ELSE ch.score END AS cond_channel
FROM score_requests r
LEFT JOIN {_request_rate_sql('app')} a ON r.app = a.app
LEFT JOIN {_request_rate_sql('device')} d ON r.device = d.device
LEFT JOIN {_request_rate_sql('os')} o ON r.os = o.os
LEFT JOIN {_request_rate_sql('channel')} ch ON r.channel = ch.channel
"""


def _past_rate_sql(key: str) -> str:
    return f"""(
  SELECT k.{key}, k.day, coalesce({_score_sql("count(c.is_attributed)", "count(*) FILTER (WHERE c.is_attributed = 1 AND c.attributed_time < k.day)")}, 0) AS score
  FROM (SELECT DISTINCT {key}, click_time::DATE AS day FROM ad_clicks
        WHERE {key} IS NOT NULL AND click_time IS NOT NULL) k
  LEFT JOIN ad_clicks c ON c.{key} = k.{key} AND c.click_time < k.day GROUP BY k.{key}, k.day)"""


# Each day's scores from the clicks before that day, installs counted once they were attributed.
PAST_TARGET_RATE_FEATURES_SQL = f"""
SELECT c.click_id, a.score AS cond_app, d.score AS cond_device, o.score AS cond_os, ch.score AS cond_channel
FROM ad_clicks c
LEFT JOIN {_past_rate_sql('app')} a ON c.app = a.app AND c.click_time::DATE = a.day
LEFT JOIN {_past_rate_sql('device')} d ON c.device = d.device AND c.click_time::DATE = d.day
LEFT JOIN {_past_rate_sql('os')} o ON c.os = o.os AND c.click_time::DATE = o.day
LEFT JOIN {_past_rate_sql('channel')} ch ON c.channel = ch.channel AND c.click_time::DATE = ch.day
"""
