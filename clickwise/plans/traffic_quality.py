"""Reports on the honesty of traffic: where clicks come from, how they follow each other and
whether they lead to installs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators.sequences import sequence_features
from clickwise.operators.target_encoding import all_present
from clickwise.session import cut_lineage
from clickwise.sources.tables import read_table

# Columns that together stand for one person's device.
CLICKER = ["ip", "app", "device", "os"]


def click_sequence_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click's place among those of its clicker, over the whole log and in order of time.

    Many earlier clicks and short, regular gaps are the usual signs of automated clicking."""
    clicks = read_table(spark, base_dir, "ad_clicks")
    return sequence_features(clicks, CLICKER, "click_time", "click_id")


def source_conversion_shortfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Installs of each address and channel against those that its mix of apps predicts.

    The log is only counted, by source and app; rates then meet these counts, not the clicks. An
    address that sends all its clicks to one app still is one row per task before the shuffle."""
    clicks = read_table(spark, base_dir, "ad_clicks").where(all_present(["app", "is_attributed"]))
    counted = [F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("is_attributed") == 1, 1)).alias("s")]
    rates = cut_lineage(clicks.groupBy("app").agg(*counted).select("app", (F.col("s") / F.col("n")).alias("rate")))

    def report(kind: str) -> DataFrame:
        by_app = clicks.where(F.col(kind).isNotNull()).groupBy(kind, "app").agg(*counted)
        return by_app.join(rates, "app").groupBy(F.lit(kind).alias("kind"), F.col(kind).alias("source")).agg(
            F.sum("n").alias("clicks"), F.sum("s").alias("conversions"), F.sum(F.col("n") * F.col("rate")).alias("expected"))
    return report("ip").unionByName(report("channel")).withColumn(
        "ratio", F.when(F.col("expected") > 0, F.col("conversions") / F.col("expected")))


# A click's row number and neighbours in its clicker's sequence, copies counted once.
CLICK_SEQUENCE_FEATURES_SQL = """
WITH c AS (SELECT DISTINCT click_id, ip, app, device, os, click_time FROM ad_clicks)
SELECT click_id, row_number() OVER w - 1 AS earlier_clicks,
       date_diff('microsecond', lag(click_time) OVER w, click_time) / 1e6 AS seconds_since_previous,
       date_diff('microsecond', click_time, lead(click_time) OVER w) / 1e6 AS seconds_to_next
FROM c WHERE click_time IS NOT NULL AND app IS NOT NULL AND device IS NOT NULL AND os IS NOT NULL
WINDOW w AS (PARTITION BY ip, app, device, os ORDER BY click_time, click_id)
UNION ALL
SELECT click_id, NULL, NULL, NULL FROM c
WHERE click_time IS NULL OR app IS NULL OR device IS NULL OR os IS NULL
"""

# Expected installs of a source: the sum of its clicks' app rates.
SOURCE_CONVERSION_SHORTFALL_SQL = """
WITH c AS (SELECT *, avg((is_attributed = 1)::INT) OVER (PARTITION BY app) AS rate FROM ad_clicks
           WHERE app IS NOT NULL AND is_attributed IS NOT NULL),
s AS (SELECT 'ip' AS kind, ip AS source, is_attributed, rate FROM c
      UNION ALL SELECT 'channel', channel, is_attributed, rate FROM c WHERE channel IS NOT NULL)
SELECT kind, source, count(*) AS clicks, count(*) FILTER (WHERE is_attributed = 1) AS conversions,
       sum(rate) AS expected, CASE WHEN sum(rate) > 0 THEN count(*) FILTER (WHERE is_attributed = 1) / sum(rate) END AS ratio
FROM s GROUP BY kind, source
"""
