"""Exploration of the click log as distributed jobs: column descriptions, profiles,
histograms, cardinalities, schema inventory and cheap approximate summaries for logs too
large for exact answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import profiling
from clickwise.operators.heavy_hitters import heavy_hitters
from clickwise.sources.tables import read_table

# Numeric columns of the click log that the profiles cover, in table order.
NUMERIC_CLICK_COLUMNS = ["click_id", "ip", "app", "device", "os", "channel", "is_attributed"]
CATEGORY_COLUMNS = ["ip", "app", "device", "os", "channel"]


def describe_click_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column."""
    return profiling.describe(read_table(spark, base_dir, "ad_clicks"), NUMERIC_CLICK_COLUMNS)


def profile_click_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """describe_click_columns plus NULL counts and cardinality per numeric column."""
    return profiling.profile(read_table(spark, base_dir, "ad_clicks"), NUMERIC_CLICK_COLUMNS)


def click_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten equal-width bin counts per numeric column."""
    return profiling.histogram(read_table(spark, base_dir, "ad_clicks"), NUMERIC_CLICK_COLUMNS, 10)


def category_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values of each category column, a missing value counting as one."""
    return profiling.cardinality(read_table(spark, base_dir, "ad_clicks"), CATEGORY_COLUMNS)


def click_schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, type and non-NULL count of every column of the click log."""
    return profiling.schema_profile(read_table(spark, base_dir, "ad_clicks"))


def approx_click_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of each numeric column from mergeable sketches (rank error
    about 1e-4 of the count)."""
    return profiling.approx_quantiles(read_table(spark, base_dir, "ad_clicks"), NUMERIC_CLICK_COLUMNS)


def approx_distinct_ips_by_app(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact clicks and HyperLogLog estimate of distinct addresses per app."""
    c = read_table(spark, base_dir, "ad_clicks").where(F.col("app").isNotNull())
    return c.groupBy("app").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.approx_count_distinct("ip", rsd=0.01).cast("bigint").alias("ips_approx"))


def approx_top_ips(spark: SparkSession, base_dir: str, capacity: int = 2000,
                   min_share: float = 0.005, k: int = 50) -> DataFrame:
    """Heaviest addresses in one pass with bounded memory.

    Estimates never exceed the true count and fall short by at most rows/(capacity+1);
    an address is listed only when its estimate alone proves it holds ``min_share`` of rows.
    """
    hh = heavy_hitters(read_table(spark, base_dir, "ad_clicks"), "ip", capacity)
    listed = hh.where(F.col("est") >= F.col("rows") * min_share)
    return listed.orderBy(F.desc("est"), F.asc("ip")).limit(k).select(
        F.col("ip").cast("int").alias("ip"), F.col("est").cast("bigint").alias("clicks_est"))


def _long_sql(cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {i} AS pos, {c}::DOUBLE AS v FROM ad_clicks"
        for i, c in enumerate(cols))


DESCRIBE_CLICK_COLUMNS_SQL = f"""
SELECT column_name, count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM ({_long_sql(NUMERIC_CLICK_COLUMNS)}) GROUP BY column_name, pos ORDER BY pos"""

def _distinct_sql(cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(DISTINCT {c}) + "
        f"CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END AS distinct_values FROM ad_clicks" for c in cols)


PROFILE_CLICK_LOG_SQL = f"""
SELECT column_name, count(v) AS count, count(*) - count(v) AS nulls, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max, any_value(distinct_values) AS cardinality
FROM ({_long_sql(NUMERIC_CLICK_COLUMNS)}) JOIN ({_distinct_sql(NUMERIC_CLICK_COLUMNS)}) USING (column_name)
GROUP BY column_name, pos ORDER BY pos"""

CLICK_HISTOGRAMS_SQL = f"""
WITH l AS (SELECT column_name, v FROM ({_long_sql(NUMERIC_CLICK_COLUMNS)}) WHERE v IS NOT NULL),
r AS (SELECT column_name,
             CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
      FROM l GROUP BY column_name),
w AS (SELECT column_name, lo, (hi - lo) / 10 AS w FROM r),
c AS (SELECT l.column_name, least(floor((v - lo) / w), 9)::INTEGER AS bin, count(*) AS rows
      FROM l JOIN w USING (column_name) GROUP BY 1, 2),
b AS (SELECT column_name, lo, w, unnest(range(0, 10))::INTEGER AS bin FROM w)
SELECT b.column_name, b.bin, lo + b.bin * w AS bin_low, lo + (b.bin + 1) * w AS bin_high,
       coalesce(c.rows, 0)::BIGINT AS rows
FROM b LEFT JOIN c ON b.column_name = c.column_name AND b.bin = c.bin"""

CATEGORY_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) + "
    f"CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END AS distinct_values, "
    f"count(*) > count({c}) AS has_null FROM ad_clicks"
    for c in CATEGORY_COLUMNS)
