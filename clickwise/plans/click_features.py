"""Per-click features and the per-group statistics behind them.

Calendar parts and group statistics attach to every click without changing the row count;
the per-group reports expose the group tables themselves, one row per key tuple.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.calendar import CALENDAR_COLUMNS, calendar_parts
from clickwise.operators.assembling import assemble_block
from clickwise.operators.group_stats import RECIPE_STAT_COLUMNS, RECIPE_STAT_SPECS, partitioned_group_statistics
from clickwise.operators.scaling import min_max_scale
from clickwise.operators.target_encoding import CATEGORY_RATE_SPECS, all_present, target_rate_features
from clickwise.sources.tables import read_table


def _clicks_with_day_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    clicks = read_table(spark, base_dir, "ad_clicks")
    return clicks.withColumns({"day": F.dayofmonth("click_time"), "hour": F.hour("click_time")})


def click_calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click with the seven calendar parts of its click time."""
    clicks = read_table(spark, base_dir, "ad_clicks")
    return clicks.select("click_id", *[e.alias(n) for n, e in calendar_parts("click_time").items()])


def scaled_calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar parts of all timed clicks, min-max scaled to the unit interval."""
    clicks = read_table(spark, base_dir, "ad_clicks").where(F.col("click_time").isNotNull())
    parts = clicks.select(
        "click_id", *[e.alias(n) for n, e in calendar_parts("click_time").items()])
    return min_max_scale(parts, CALENDAR_COLUMNS)


def click_group_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click with the eighteen per-group statistics of the feature recipe, computed
    over the whole log as delivered (no rebalancing, no row drops).

    The ten address-keyed statistics share one shuffle by address (hot addresses split off);
    the app- and channel-keyed ones join small group tables."""
    clicks = read_table(spark, base_dir, "ad_clicks").select(
        "click_id", "ip", "app", "device", "os", "channel",
        F.dayofmonth("click_time").alias("dt_day"), F.hour("click_time").alias("dt_hour"))
    return partitioned_group_statistics(clicks, RECIPE_STAT_SPECS, "ip").select("click_id", *RECIPE_STAT_COLUMNS)


def assemble_click_features(spark: SparkSession, base_dir: str, dates: str = "skip", scores: str = "skip",
                            statistics: str = "error") -> DataFrame:
    """Every labelled click with its calendar parts, target scores and group statistics as arrays.

    Each block is computed over the rows that the blocks before it kept. ``dates``, ``scores`` and
    ``statistics`` say what happens to a row that lacks a value in that block: 'skip' leaves it out,
    'keep' puts NaN there and 'error' fails the job."""
    clicks = read_table(spark, base_dir, "ad_clicks").where(F.col("is_attributed").isin(0, 1)).select(
        "click_id", "is_attributed", "ip", "app", "device", "os", "channel", *[
            e.alias(n) for n, e in calendar_parts("click_time").items()])
    dated = assemble_block(clicks, CALENDAR_COLUMNS, "dt_cols", dates)
    rated = assemble_block(target_rate_features(dated), [s.output for s in CATEGORY_RATE_SPECS], "cond_cols", scores)
    counted = partitioned_group_statistics(rated, RECIPE_STAT_SPECS, "ip")
    return assemble_block(counted, RECIPE_STAT_COLUMNS, "st_cols", statistics).select(
        "click_id", "is_attributed", "dt_cols", "cond_cols", "st_cols")


def ip_app_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per address and app: clicks, non-NULL channel count and distinct OS count."""
    c = _clicks_with_day_hour(spark, base_dir)
    return c.where(all_present(["ip", "app"])).groupBy("ip", "app").agg(
        F.count(F.lit(1)).alias("clicks"), F.count("channel").alias("channel_count"),
        F.count_distinct("os").alias("os_distinct"))


def _spread(c: DataFrame, keys: list[str], value: str) -> DataFrame:
    return c.where(all_present(keys)).groupBy(*keys).agg(
        F.count(value).alias(f"{value}_count"),
        F.coalesce(F.avg(value), F.lit(0.0)).alias(f"{value}_mean"),
        F.coalesce(F.var_samp(value), F.lit(0.0)).alias(f"{value}_var"))


def ip_app_channel_day_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per address, app and channel: count, mean and sample variance of the click day."""
    return _spread(_clicks_with_day_hour(spark, base_dir), ["ip", "app", "channel"], "day")


def ip_app_os_hour_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per address, app and OS: count, mean and sample variance of the click hour."""
    return _spread(_clicks_with_day_hour(spark, base_dir), ["ip", "app", "os"], "hour")


def app_channel_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per app: clicks carrying a channel and the number of distinct channels."""
    c = read_table(spark, base_dir, "ad_clicks")
    return c.where(F.col("app").isNotNull()).groupBy("app").agg(
        F.count("channel").alias("channel_count"),
        F.count_distinct("channel").alias("channel_distinct"))


def channel_app_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel: clicks carrying an app and the number of distinct apps served."""
    c = read_table(spark, base_dir, "ad_clicks")
    return c.where(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.count("app").alias("app_count"), F.count_distinct("app").alias("app_distinct"))


def ip_day_hour_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per address and day of month: clicks and distinct active hours."""
    c = _clicks_with_day_hour(spark, base_dir)
    return c.where(all_present(["ip", "day"])).groupBy("ip", "day").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("hour").alias("hours_distinct"))


def ip_device_os_app_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per address, device and OS: clicks and distinct apps clicked."""
    c = read_table(spark, base_dir, "ad_clicks")
    keys = ["ip", "device", "os"]
    return c.where(all_present(keys)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("app").alias("apps_distinct"))


def ip_distinct_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per address: clicks, conversions and distinct channels, devices and apps."""
    c = read_table(spark, base_dir, "ad_clicks")
    return c.where(F.col("ip").isNotNull()).groupBy("ip").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.sum("is_attributed").cast("bigint").alias("conversions"),
        F.count_distinct("channel").alias("channels_distinct"),
        F.count_distinct("device").alias("devices_distinct"),
        F.count_distinct("app").alias("apps_distinct"))


_CAL_SQL = """
    dayofmonth(click_time)::INTEGER AS dt_day, hour(click_time)::INTEGER AS dt_hour,
    minute(click_time)::INTEGER AS dt_minute, second(click_time)::INTEGER AS dt_second,
    dayofyear(click_time)::INTEGER AS dt_dayofyear, (dayofweek(click_time) + 1)::INTEGER AS dt_dayofweek,
    weekofyear(click_time)::INTEGER AS dt_weekofyear"""

CLICK_CALENDAR_FEATURES_SQL = f"SELECT click_id, {_CAL_SQL} FROM ad_clicks"


def _scaled_sql(c: str) -> str:
    return (f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 0.5 ELSE "
            f"({c} - min({c}) OVER ())::DOUBLE / (max({c}) OVER () - min({c}) OVER ()) END AS {c}")


SCALED_CALENDAR_FEATURES_SQL = (
    f"WITH p AS (SELECT click_id, {_CAL_SQL} FROM ad_clicks WHERE click_time IS NOT NULL) "
    f"SELECT click_id, {', '.join(_scaled_sql(c) for c in CALENDAR_COLUMNS)} FROM p"
)


def _stats_join_sql(alias: str, keys: list[str], exprs: str) -> str:
    where = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    on = " AND ".join(f"b.{k} = {alias}.{k}" for k in keys)
    return (f"LEFT JOIN (SELECT {', '.join(keys)}, {exprs} FROM base WHERE {where} "
            f"GROUP BY {', '.join(keys)}) {alias} ON {on}")


CLICK_GROUP_STATISTICS_SQL = f"""
WITH base AS (
  SELECT click_id, ip, app, device, os, channel,
         dayofmonth(click_time)::INTEGER AS d, hour(click_time)::INTEGER AS h
  FROM ad_clicks)
SELECT b.click_id, g1.app_count, g2.channel_device_var, g2.channel_device_count,
       g2.channel_device_mean, g3.channel_app_count, g3.channel_app_distinct,
       g4.app_os_hour_var, g4.app_os_hour_count, g4.app_os_hour_mean,
       g5.app_channel_count, g5.app_channel_distinct, g6.app_day_hour_mean,
       g7.ip_channel_distinct, g7.ip_device_distinct, g8.ip_device_os_app_distinct,
       g1.app_os_distinct, g7.ip_app_distinct, g9.ip_day_distinct
FROM base b
{_stats_join_sql('g1', ['ip', 'app'], 'count(channel) AS app_count, count(DISTINCT os) AS app_os_distinct')}
{_stats_join_sql('g2', ['ip', 'app', 'channel'], 'coalesce(var_samp(d), 0) AS channel_device_var, count(d) AS channel_device_count, coalesce(avg(d), 0) AS channel_device_mean')}
{_stats_join_sql('g3', ['app'], 'count(channel) AS channel_app_count, count(DISTINCT channel) AS channel_app_distinct')}
{_stats_join_sql('g4', ['ip', 'app', 'os'], 'coalesce(var_samp(h), 0) AS app_os_hour_var, count(h) AS app_os_hour_count, coalesce(avg(h), 0) AS app_os_hour_mean')}
{_stats_join_sql('g5', ['channel'], 'count(app) AS app_channel_count, count(DISTINCT app) AS app_channel_distinct')}
{_stats_join_sql('g6', ['ip', 'app', 'd', 'h'], 'coalesce(avg(h), 0) AS app_day_hour_mean')}
{_stats_join_sql('g7', ['ip'], 'count(DISTINCT channel) AS ip_channel_distinct, count(DISTINCT device) AS ip_device_distinct, count(DISTINCT app) AS ip_app_distinct')}
{_stats_join_sql('g8', ['ip', 'device', 'os'], 'count(DISTINCT app) AS ip_device_os_app_distinct')}
{_stats_join_sql('g9', ['ip', 'd'], 'count(DISTINCT h) AS ip_day_distinct')}
"""

_DH = "SELECT *, dayofmonth(click_time)::INTEGER AS day, hour(click_time)::INTEGER AS hour FROM ad_clicks"

IP_APP_STATS_SQL = """
SELECT ip, app, count(*) AS clicks, count(channel) AS channel_count, count(DISTINCT os) AS os_distinct
FROM ad_clicks WHERE ip IS NOT NULL AND app IS NOT NULL GROUP BY ip, app"""

IP_APP_CHANNEL_DAY_STATS_SQL = f"""
SELECT ip, app, channel, count(day) AS day_count, coalesce(avg(day), 0) AS day_mean,
       coalesce(var_samp(day), 0) AS day_var
FROM ({_DH}) WHERE ip IS NOT NULL AND app IS NOT NULL AND channel IS NOT NULL
GROUP BY ip, app, channel"""

IP_APP_OS_HOUR_STATS_SQL = f"""
SELECT ip, app, os, count(hour) AS hour_count, coalesce(avg(hour), 0) AS hour_mean,
       coalesce(var_samp(hour), 0) AS hour_var
FROM ({_DH}) WHERE ip IS NOT NULL AND app IS NOT NULL AND os IS NOT NULL
GROUP BY ip, app, os"""

APP_CHANNEL_STATS_SQL = """
SELECT app, count(channel) AS channel_count, count(DISTINCT channel) AS channel_distinct
FROM ad_clicks WHERE app IS NOT NULL GROUP BY app"""

CHANNEL_APP_STATS_SQL = """
SELECT channel, count(app) AS app_count, count(DISTINCT app) AS app_distinct
FROM ad_clicks WHERE channel IS NOT NULL GROUP BY channel"""

IP_DAY_HOUR_STATS_SQL = f"""
SELECT ip, day, count(*) AS clicks, count(DISTINCT hour) AS hours_distinct
FROM ({_DH}) WHERE ip IS NOT NULL AND day IS NOT NULL GROUP BY ip, day"""

IP_DEVICE_OS_APP_DISTINCT_SQL = """
SELECT ip, device, os, count(*) AS clicks, count(DISTINCT app) AS apps_distinct
FROM ad_clicks WHERE ip IS NOT NULL AND device IS NOT NULL AND os IS NOT NULL
GROUP BY ip, device, os"""

IP_DISTINCT_PROFILE_SQL = """
SELECT ip, count(*) AS clicks, sum(is_attributed)::BIGINT AS conversions,
       count(DISTINCT channel) AS channels_distinct, count(DISTINCT device) AS devices_distinct,
       count(DISTINCT app) AS apps_distinct
FROM ad_clicks WHERE ip IS NOT NULL GROUP BY ip"""
