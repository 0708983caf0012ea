"""Target scores kept current from each night's deliveries alone.

A score needs only three counts per code, and counts add up. Each night therefore stores its own
share of them, a table as small as the number of codes, and the log of earlier nights isn't read
again. Nothing is ever overwritten: running a night once more adds a newer share, and only the
newest one of a night counts.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.functions.rates import weighted_rate
from clickwise.session import run_output_dir
from clickwise.sources.tables import read_table

CODES = ["app", "device", "os", "channel"]
_COUNTS = ["clicks", "n", "conversions"]


def store_night(deliveries: DataFrame, night: dt.date, store: str) -> None:
    """Add a night's share of the counts to ``store``, in place of any share it had before."""
    counts = (deliveries.select(*CODES, "is_attributed").unpivot("is_attributed", CODES, "column_name", "code")
              .where(F.col("code").isNotNull()).groupBy("column_name", "code").agg(
                  F.count(F.lit(1)).alias("clicks"), F.count("is_attributed").alias("n"),
                  F.coalesce(F.sum("is_attributed"), F.lit(0)).cast("bigint").alias("conversions")))
    # A row without a code stands for the night itself, so that one without clicks replaces its share too.
    mark = deliveries.sparkSession.createDataFrame(
        [(None, None, 0, 0, 0)], "column_name string, code int, clicks bigint, n bigint, conversions bigint")
    counts.unionByName(mark).write.parquet(f"{store}/night={night}/run={time.time_ns()}")


def scores_by_night(spark: SparkSession, store: str) -> DataFrame:
    """The scores as they stood after each stored night, for every code delivered until then."""
    shares = spark.read.parquet(store)
    newest = shares.groupBy("night").agg(F.max("run").alias("run"))
    shares = shares.join(newest, ["night", "run"]).drop("run")
    nights = sorted(r.night for r in newest.select("night").collect())
    own = shares.where("code IS NOT NULL")
    since = own.groupBy("column_name", "code").agg(F.min("night").alias("first"))
    every = since.select("column_name", "code", F.explode(F.filter(
        F.lit(nights), lambda night: night >= F.col("first"))).alias("night"))
    so_far = Window.partitionBy("column_name", "code").orderBy("night").rowsBetween(Window.unboundedPreceding, 0)
    totals = every.join(own, ["column_name", "code", "night"], "left").select(
        "night", "column_name", "code", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in _COUNTS])
    return totals.withColumns({"conversions": F.when(F.col("n") > 0, F.col("conversions")),
                               "score": weighted_rate("conversions", "n")})


def refresh_target_scores_nightly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take in the log night by night, by the date of delivery, and report the scores after each."""
    clicks, store = read_table(spark, base_dir, "ad_clicks"), run_output_dir(spark, "nightly_scores")
    nights = [r.night for r in clicks.select(F.to_date("ingest_time").alias("night")).distinct().collect()]
    for night in sorted(nights):
        start, end = (F.lit(str(night + dt.timedelta(days=d))).cast("timestamp_ntz") for d in (0, 1))
        store_night(clicks.where((F.col("ingest_time") >= start) & (F.col("ingest_time") < end)), night, store)
    return scores_by_night(spark, store)


# Scores after each night over all rows delivered until then.
REFRESH_TARGET_SCORES_NIGHTLY_SQL = """
WITH rows AS (
  SELECT ingest_time::DATE AS night, is_attributed, unnest(['app', 'device', 'os', 'channel']) AS column_name,
         unnest([app, device, os, channel]) AS code FROM ad_clicks),
nights AS (SELECT DISTINCT night FROM rows)
SELECT nights.night, column_name, code, count(*) AS clicks, count(is_attributed) AS n,
       sum(is_attributed)::BIGINT AS conversions,
       CASE WHEN count(is_attributed) > 0 THEN sum(is_attributed)::DOUBLE / count(is_attributed)
            * least(1.0, ln(count(is_attributed)) / ln(100000)) END AS score
FROM nights JOIN rows ON rows.night <= nights.night WHERE code IS NOT NULL GROUP BY ALL
"""
