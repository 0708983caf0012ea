"""Traffic, label balance and data-quality reports over the click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.functions.calendar import hour_start
from clickwise.operators.dedupe import duplicate_report, keep_first
from clickwise.operators.profiling import exact_quantiles
from clickwise.operators.ranking import top_k, top_values
from clickwise.session import run_output_dir
from clickwise.sources.tables import CLICK_COLUMNS, read_table

def _converted():
    return F.count(F.when(F.col("is_attributed") == 1, 1))


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per label value, NULL included as its own row: the class balance."""
    c = read_table(spark, base_dir, "ad_clicks")
    return c.groupBy("is_attributed").agg(F.count(F.lit(1)).alias("rows"))


def positive_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The converted clicks (label 1), repeats included; the filter reaches the scan."""
    return read_table(spark, base_dir, "ad_clicks").where(F.col("is_attributed") == 1)


def daily_label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, labelled rows, conversions and conversion rate per click date."""
    c = read_table(spark, base_dir, "ad_clicks")
    return c.groupBy(F.to_date("click_time").alias("day")).agg(
        F.count(F.lit(1)).alias("clicks"), F.count("is_attributed").alias("labelled"),
        _converted().alias("conversions"),
    ).withColumn("rate", F.when(F.col("labelled") > 0, F.col("conversions") / F.col("labelled")))


def hourly_click_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, distinct addresses and conversions per clock hour."""
    c = read_table(spark, base_dir, "ad_clicks").where(F.col("click_time").isNotNull())
    return c.groupBy(hour_start("click_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("ip").alias("ips"),
        _converted().alias("conversions"))


def app_hour_conversion_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion rate of each app by hour of day."""
    c = read_table(spark, base_dir, "ad_clicks").where(
        F.col("app").isNotNull() & F.col("click_time").isNotNull())
    return c.groupBy("app", F.hour("click_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("clicks"), _converted().alias("conversions"),
        F.count("is_attributed").alias("_labelled"),
    ).select("app", "hour", "clicks", "conversions",
             F.when(F.col("_labelled") > 0, F.col("conversions") / F.col("_labelled")).alias("rate"))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late records arrive per click date: late rows (over an hour), the largest lag
    in seconds and rows landing on a later date than their click."""
    c = read_table(spark, base_dir, "ad_clicks").where(F.col("click_time").isNotNull())
    lag = F.timestamp_diff("MICROSECOND", F.col("click_time"), F.col("ingest_time")) / F.lit(1e6)
    return c.withColumn("_lag", lag).groupBy(F.to_date("click_time").alias("day")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count(F.when(F.col("_lag") > 3600, 1)).alias("late"),
        F.max("_lag").alias("max_lag_seconds"),
        F.count(F.when(F.to_date("ingest_time") > F.to_date("click_time"), 1)).alias("after_day"))


def feature_row_attrition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows surviving each row-dropping step of the feature recipe, in one pass."""
    c = read_table(spark, base_dir, "ad_clicks")
    labelled = F.col("is_attributed").isNotNull()
    timed = labelled & F.col("click_time").isNotNull()
    categorised = timed & F.col("app").isNotNull() & F.col("device").isNotNull() \
        & F.col("os").isNotNull() & F.col("channel").isNotNull()
    counts = c.agg(
        F.count(F.lit(1)).alias("input"), F.count(F.when(labelled, 1)).alias("labelled"),
        F.count(F.when(timed, 1)).alias("timed"), F.count(F.when(categorised, 1)).alias("categorised"))
    steps = F.array(*[
        F.struct(F.lit(name).alias("step"), F.col(name).alias("rows"),
                 (F.col(prev) - F.col(name) if prev else F.lit(0).cast("bigint")).alias("dropped"))
        for name, prev in [("input", None), ("labelled", "input"), ("timed", "labelled"),
                           ("categorised", "timed")]
    ])
    return counts.select(F.inline(steps))


def top_apps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most clicked apps with their click counts."""
    return top_values(read_table(spark, base_dir, "ad_clicks"), "app", 20)


def top_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 most clicked device codes with their click counts."""
    return top_values(read_table(spark, base_dir, "ad_clicks"), "device", 10)


def top_ips_by_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 busiest addresses with traffic share and conversion rate."""
    c = read_table(spark, base_dir, "ad_clicks")
    per_ip = c.groupBy("ip").agg(
        F.count(F.lit(1)).alias("clicks"), _converted().alias("conversions"),
        F.count("is_attributed").alias("_labelled"))
    total = c.agg(F.count(F.lit(1))).scalar()
    top = top_k(per_ip, [F.desc("clicks"), F.asc("ip")], 20)
    return top.select(
        "rank", "ip", "clicks", (F.col("clicks") / total).alias("share"), "conversions",
        F.when(F.col("_labelled") > 0, F.col("conversions") / F.col("_labelled")).alias("rate"))


def first_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five click records in arrival order."""
    c = read_table(spark, base_dir, "ad_clicks")
    return top_k(c, [F.asc("ingest_time"), F.asc("click_id")], 5, "pos").select(*CLICK_COLUMNS, "pos")


def duplicate_click_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click ids delivered more than once, with deliveries and whether copies are identical."""
    return duplicate_report(read_table(spark, base_dir, "ad_clicks"), "click_id")


def dedupe_clicks(clicks: DataFrame) -> DataFrame:
    """One row per click id: the earliest delivery, then smallest values in table order."""
    return keep_first(clicks, "click_id", ["ingest_time"])


def write_deduped_clicks(clicks: DataFrame, path: str) -> None:
    dedupe_clicks(clicks).write.mode("errorifexists").parquet(path)


def dedupe_click_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove replayed deliveries and store the clean log; returns the stored table."""
    path = run_output_dir(spark, "dedupe_click_log")
    write_deduped_clicks(read_table(spark, base_dir, "ad_clicks"), path)
    return spark.read.parquet(path)


def attribution_lag_by_app(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long installs take after the click, per app.

    Over attributed clicks (label 1): ``attributed`` rows, ``missing_time`` those lacking a
    click or attribution time, and over the rest the lag in seconds: mean, interpolated
    median and 90th percentile, maximum, and ``within_minute`` installs at most 60 s after
    the click. Quantiles are exact and computed without gathering an app in one task.
    """
    c = read_table(spark, base_dir, "ad_clicks").where(
        F.col("app").isNotNull() & (F.col("is_attributed") == 1))
    lag = F.timestamp_diff("MICROSECOND", F.col("click_time"), F.col("attributed_time")) / F.lit(1e6)
    c = c.withColumn("lag", lag)
    moments = c.groupBy("app").agg(
        F.count(F.lit(1)).alias("attributed"),
        F.count(F.when(F.col("lag").isNull(), 1)).alias("missing_time"),
        F.avg("lag").alias("mean_lag"), F.max("lag").alias("max_lag"),
        F.count(F.when(F.col("lag") <= 60, 1)).alias("within_minute"))
    q = exact_quantiles(c.select("app", F.col("lag").alias("value")), (0.5, 0.9), name_col="app")
    wide = q.groupBy("app").agg(F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("median_lag"),
                                F.max(F.when(F.col("p") == 0.9, F.col("q"))).alias("p90_lag"))
    return moments.join(wide, "app", "left").select(
        "app", "attributed", "missing_time", "mean_lag", "median_lag", "p90_lag", "max_lag", "within_minute")


def ip_click_bursts(spark: SparkSession, base_dir: str, min_clicks: int = 10, factor: float = 5.0) -> DataFrame:
    """Addresses with burst minutes: minutes whose clicks reach both ``min_clicks`` and
    ``factor`` times the address's own mean clicks per active minute, a click-farm signal.

    Per address with at least one burst: clicks, active minutes, mean and max clicks per
    minute, and burst minutes. Both aggregations are partial-then-final; the busiest
    gateway collapses to one row per active minute before its rows meet.
    """
    c = read_table(spark, base_dir, "ad_clicks").where(F.col("click_time").isNotNull())
    minute = F.make_timestamp_ntz(F.year("click_time"), F.month("click_time"), F.dayofmonth("click_time"),
                                  F.hour("click_time"), F.minute("click_time"), F.lit(0))
    per_minute = c.groupBy("ip", minute.alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    w_total, w_minutes = F.sum("n"), F.count(F.lit(1))
    per_ip = per_minute.groupBy("ip").agg(
        w_total.alias("clicks"), w_minutes.alias("active_minutes"), F.max("n").alias("max_per_minute"))
    scored = per_minute.join(per_ip, "ip").withColumn(
        "mean_per_minute", F.col("clicks") / F.col("active_minutes"))
    burst = (F.col("n") >= F.lit(min_clicks)) & (F.col("n") >= F.lit(factor) * F.col("mean_per_minute"))
    out = scored.groupBy("ip", "clicks", "active_minutes", "mean_per_minute", "max_per_minute").agg(
        F.count(F.when(burst, 1)).alias("burst_minutes"))
    return out.where(F.col("burst_minutes") > 0).select(
        "ip", "clicks", "active_minutes", "mean_per_minute", "max_per_minute", "burst_minutes")


IP_CLICK_BURSTS_SQL = """
WITH m AS (SELECT ip, date_trunc('minute', click_time) AS minute, count(*) AS n
           FROM ad_clicks WHERE click_time IS NOT NULL GROUP BY 1, 2),
p AS (SELECT ip, sum(n)::BIGINT AS clicks, count(*) AS active_minutes, max(n) AS max_per_minute FROM m GROUP BY ip)
SELECT p.ip, p.clicks, p.active_minutes, p.clicks / p.active_minutes AS mean_per_minute, p.max_per_minute,
       count(*) FILTER (WHERE m.n >= 10 AND m.n >= 5.0 * (p.clicks / p.active_minutes)) AS burst_minutes
FROM m JOIN p USING (ip)
GROUP BY p.ip, p.clicks, p.active_minutes, p.max_per_minute
HAVING count(*) FILTER (WHERE m.n >= 10 AND m.n >= 5.0 * (p.clicks / p.active_minutes)) > 0"""


ATTRIBUTION_LAG_BY_APP_SQL = """
WITH c AS (SELECT app, (epoch_us(attributed_time) - epoch_us(click_time)) / 1e6 AS lag
           FROM ad_clicks WHERE app IS NOT NULL AND is_attributed = 1)
SELECT app, count(*) AS attributed, count(*) FILTER (WHERE lag IS NULL) AS missing_time,
       avg(lag) AS mean_lag, quantile_cont(lag, 0.5) AS median_lag, quantile_cont(lag, 0.9) AS p90_lag,
       max(lag) AS max_lag, count(*) FILTER (WHERE lag <= 60) AS within_minute
FROM c GROUP BY app"""

LABEL_DISTRIBUTION_SQL = "SELECT is_attributed, count(*) AS rows FROM ad_clicks GROUP BY is_attributed"

POSITIVE_CLICKS_SQL = "SELECT * FROM ad_clicks WHERE is_attributed = 1"

DAILY_LABEL_DISTRIBUTION_SQL = """
SELECT click_time::DATE AS day, count(*) AS clicks, count(is_attributed) AS labelled,
       count(*) FILTER (WHERE is_attributed = 1) AS conversions,
       CASE WHEN count(is_attributed) > 0
            THEN (count(*) FILTER (WHERE is_attributed = 1))::DOUBLE / count(is_attributed) END AS rate
FROM ad_clicks GROUP BY 1"""

HOURLY_CLICK_VOLUME_SQL = """
SELECT date_trunc('hour', click_time) AS hour_start, count(*) AS clicks,
       count(DISTINCT ip) AS ips, count(*) FILTER (WHERE is_attributed = 1) AS conversions
FROM ad_clicks WHERE click_time IS NOT NULL GROUP BY 1"""

APP_HOUR_CONVERSION_RATES_SQL = """
SELECT app, hour(click_time)::INTEGER AS hour, count(*) AS clicks,
       count(*) FILTER (WHERE is_attributed = 1) AS conversions,
       CASE WHEN count(is_attributed) > 0
            THEN (count(*) FILTER (WHERE is_attributed = 1))::DOUBLE / count(is_attributed) END AS rate
FROM ad_clicks WHERE app IS NOT NULL AND click_time IS NOT NULL GROUP BY 1, 2"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT click_time::DATE AS day, count(*) AS clicks,
       count(*) FILTER (WHERE epoch_us(ingest_time) - epoch_us(click_time) > 3600000000) AS late,
       max((epoch_us(ingest_time) - epoch_us(click_time)) / 1e6) AS max_lag_seconds,
       count(*) FILTER (WHERE ingest_time::DATE > click_time::DATE) AS after_day
FROM ad_clicks WHERE click_time IS NOT NULL GROUP BY 1"""

FEATURE_ROW_ATTRITION_SQL = """
WITH c AS (
  SELECT count(*) AS input,
         count(*) FILTER (WHERE is_attributed IS NOT NULL) AS labelled,
         count(*) FILTER (WHERE is_attributed IS NOT NULL AND click_time IS NOT NULL) AS timed,
         count(*) FILTER (WHERE is_attributed IS NOT NULL AND click_time IS NOT NULL
             AND app IS NOT NULL AND device IS NOT NULL AND os IS NOT NULL
             AND channel IS NOT NULL) AS categorised
  FROM ad_clicks)
SELECT 'input' AS step, input AS rows, 0::BIGINT AS dropped FROM c
UNION ALL SELECT 'labelled', labelled, input - labelled FROM c
UNION ALL SELECT 'timed', timed, labelled - timed FROM c
UNION ALL SELECT 'categorised', categorised, timed - categorised FROM c"""


def _top_sql(col: str, k: int) -> str:
    return (f"SELECT (row_number() OVER (ORDER BY count(*) DESC, {col}))::INTEGER AS rank, "
            f"{col}, count(*) AS clicks FROM ad_clicks WHERE {col} IS NOT NULL "
            f"GROUP BY {col} ORDER BY rank LIMIT {k}")


TOP_APPS_SQL = _top_sql("app", 20)
TOP_DEVICES_SQL = _top_sql("device", 10)

TOP_IPS_BY_CLICKS_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, ip))::INTEGER AS rank, ip, count(*) AS clicks,
       count(*)::DOUBLE / (SELECT count(*) FROM ad_clicks) AS share,
       count(*) FILTER (WHERE is_attributed = 1) AS conversions,
       CASE WHEN count(is_attributed) > 0
            THEN (count(*) FILTER (WHERE is_attributed = 1))::DOUBLE / count(is_attributed) END AS rate
FROM ad_clicks GROUP BY ip ORDER BY rank LIMIT 20"""

FIRST_CLICKS_SQL = """
SELECT *, (row_number() OVER (ORDER BY ingest_time, click_id))::INTEGER AS pos
FROM ad_clicks ORDER BY ingest_time, click_id LIMIT 5"""

DUPLICATE_CLICK_REPORT_SQL = """
SELECT click_id, count(*) AS deliveries,
       count(DISTINCT (ip, app, device, os, channel, click_time, attributed_time,
                       is_attributed, ingest_time)) = 1 AS identical
FROM ad_clicks GROUP BY click_id HAVING count(*) >= 2"""

DEDUPE_CLICK_LOG_SQL = """
SELECT click_id, ip, app, device, os, channel, click_time, attributed_time, is_attributed, ingest_time
FROM (SELECT *, row_number() OVER (PARTITION BY click_id ORDER BY ingest_time, ip NULLS LAST,
        app NULLS LAST, device NULLS LAST, os NULLS LAST, channel NULLS LAST,
        click_time NULLS LAST, attributed_time NULLS LAST, is_attributed NULLS LAST) AS rn
      FROM ad_clicks) WHERE rn = 1"""
