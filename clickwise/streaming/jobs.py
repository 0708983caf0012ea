"""The streaming jobs. Each ``start_*`` function takes a streaming DataFrame, an output
folder and a checkpoint folder, starts the query and returns it; each ``read_*`` function
builds the job's current result from its output folder.

Timing rules are row-level and therefore independent of batch boundaries: a click is on
time when it arrives at most two hours after the end of its click hour. Where state is kept
(deduplication, distinct apps per address-hour, running totals per category), it lives in
Spark's checkpointed state store and watermarks bound it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.functions.calendar import hour_start, utc_instant
from clickwise.functions.rates import weighted_rate
from clickwise.operators.target_encoding import RateSpec, attach_target_rates
from clickwise.sources import feed
from clickwise.streaming.sinks import BatchTableWriter, latest_per_key, read_batches

LATENESS = "2 hours"

EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def _start_without_empty_batches(spark: SparkSession, writer, available_now: bool) -> StreamingQuery:
    """Start a job whose output never waits for a watermark. Batches without rows would only go through all
    its state to drop old keys, which the next arrivals do as well. A query copies the session's settings as
    it starts, so the session gets its own back at once."""
    before = spark.conf.get(EMPTY_BATCHES)
    spark.conf.set(EMPTY_BATCHES, "false")
    try:
        return _trigger(writer, available_now).start()
    finally:
        spark.conf.set(EMPTY_BATCHES, before)


def on_time(click_time: str = "click_time", ingest_time: str = "ingest_time"):
    """Arrived no later than two hours after the end of the click's hour."""
    return F.col(ingest_time) <= hour_start(click_time) + F.expr(f"INTERVAL 1 HOUR + INTERVAL {LATENESS}")


def start_land_clicks(clicks: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land every arriving row, partitioned by click date, through the file sink."""
    landed = clicks.withColumn("click_date", F.to_date("click_time"))
    w = (landed.writeStream.format("parquet").partitionBy("click_date")
         .option("path", out).option("checkpointLocation", checkpoint))
    return _trigger(w, available_now).start()


def read_landed(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)


class _FirstArrivals:
    """The rows of one micro-batch whose click id is new."""

    def __init__(self, out: str, retention: str):
        self.out, self.retention = out, retention
        self.writer = BatchTableWriter(out)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["click_id"])
        if batch_id > 0:
            # as text, which no time zone of this process can shift
            since = batch.agg((F.min("ingest_time") - F.expr(f"INTERVAL {self.retention}")).cast("string")).first()[0]
            known = read_batches(batch.sparkSession, self.out).where(
                F.col("ingest_time") >= F.lit(since).cast("timestamp_ntz"))
            new = new.join(known.select("click_id"), "click_id", "left_anti").select(*batch.columns)
        self.writer.write(new, batch_id)


def start_dedupe_clicks(clicks: DataFrame, out: str, checkpoint: str, retention: str = "48 hours",
                        available_now: bool = True) -> StreamingQuery:
    """Emit each click id the first time it arrives; look for it among those of the last ``retention``
    of arrival time, the longest gap between a delivery and its replays.

    The emitted rows themselves say which ids are known, so none are kept in the executors' memory."""
    w = clicks.writeStream.foreachBatch(_FirstArrivals(out, retention)).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now).start()


def read_deduped(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out).drop("batch_id")


class _HourlyPartials:
    """Partial counts of one micro-batch, keyed by click hour."""

    def __init__(self, out: str):
        self.writer = BatchTableWriter(out)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        timed = batch.where(F.col("click_time").isNotNull()).withColumns(
            {"hour_start": hour_start("click_time"), "_on_time": on_time()})
        partial = timed.groupBy("hour_start").agg(
            F.count(F.when(F.col("_on_time"), 1)).alias("clicks"),
            F.count(F.when(F.col("_on_time") & (F.col("is_attributed") == 1), 1)).alias("conversions"),
            F.count(F.when(~F.col("_on_time"), 1)).alias("dropped_late"))
        self.writer.write(partial, batch_id)


def start_hourly_clicks(clicks: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per click hour: on-time clicks and conversions, and late rows dropped.

    Each micro-batch contributes partial counts keyed by hour; all three are additive, so
    no state is kept and a row arriving days late is still counted as a late drop.
    """
    w = clicks.writeStream.foreachBatch(_HourlyPartials(out)).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now).start()


def read_hourly_clicks(spark: SparkSession, out: str) -> DataFrame:
    sums = read_batches(spark, out).groupBy("hour_start").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("clicks", "conversions", "dropped_late")])
    return sums.where(F.col("clicks") > 0)


def start_ip_hourly_counts(clicks: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Per address and click hour: on-time clicks and distinct apps.

    State per (address, hour) holds the set of apps seen; the click-time watermark trails
    the newest click by three hours, so an hour's state is dropped only after every on-time
    row of that hour must have arrived. Each batch emits the groups it changed.
    """
    timed = clicks.where(F.col("click_time").isNotNull() & on_time()).withColumns(
        {"hour_start": hour_start("click_time"), "_event": utc_instant("click_time")})
    agg = (timed.withWatermark("_event", "3 hours")
           .groupBy("ip", "hour_start", F.window("_event", "1 hour"))
           .agg(F.count(F.lit(1)).alias("clicks"), F.size(F.collect_set("app")).cast("bigint").alias("apps"))
           .drop("window"))
    w = agg.writeStream.outputMode("update").foreachBatch(BatchTableWriter(out)) \
        .option("checkpointLocation", checkpoint)
    return _start_without_empty_batches(clicks.sparkSession, w, available_now)


def read_ip_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(read_batches(spark, out), ["ip", "hour_start"]).select("ip", "hour_start", "clicks", "apps")


def start_app_conversion_rates(clicks: DataFrame, out: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Running clicks, labelled rows and conversions per app in the state store."""
    totals = clicks.where(F.col("app").isNotNull()).groupBy("app").agg(
        F.count(F.lit(1)).alias("clicks"), F.count("is_attributed").alias("n"),
        F.sum("is_attributed").cast("bigint").alias("conversions"))
    w = totals.writeStream.outputMode("update").foreachBatch(BatchTableWriter(out)) \
        .option("checkpointLocation", checkpoint)
    return _trigger(w, available_now).start()


def read_app_conversion_rates(spark: SparkSession, out: str) -> DataFrame:
    latest = latest_per_key(read_batches(spark, out), ["app"])
    return latest.select("app", "clicks", "n", "conversions",
                         weighted_rate("conversions", "n").alias("score"))


def start_label_distribution(clicks: DataFrame, out: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Running row count per label value, NULL included."""
    totals = clicks.groupBy("is_attributed").agg(F.count(F.lit(1)).alias("rows"))
    w = totals.writeStream.outputMode("update").foreachBatch(BatchTableWriter(out)) \
        .option("checkpointLocation", checkpoint)
    return _trigger(w, available_now).start()


def read_label_distribution(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(read_batches(spark, out), ["is_attributed"])


class _FeedBatch:
    """Classify one batch of feed lines against every header seen so far."""

    def __init__(self, out: str):
        self.out = out.rstrip("/")
        self.headers = BatchTableWriter(f"{self.out}/headers")
        self.lines = BatchTableWriter(f"{self.out}/lines")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.headers.write(batch.where(F.col("line_no") == 1), batch_id)
        seen = read_batches(spark, f"{self.out}/headers").drop("batch_id")
        body = batch.where(F.col("line_no") > 1)
        self.lines.write(feed.classify_feed_lines(seen.unionByName(body)), batch_id)


def start_feed_ingest(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Classify arriving feed lines; valid rows and quarantined lines are written per batch."""
    w = lines.writeStream.foreachBatch(_FeedBatch(out)).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now).start()


def read_feed_valid(spark: SparkSession, out: str) -> DataFrame:
    classified = read_batches(spark, f"{out.rstrip('/')}/lines")
    return feed.valid_clicks(classified)


def read_feed_rejected(spark: SparkSession, out: str) -> DataFrame:
    return feed.rejected_lines(read_batches(spark, f"{out.rstrip('/')}/lines"))


def start_request_encoding(requests: DataFrame, tables: Mapping[RateSpec, DataFrame], out: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Attach fitted target scores to arriving requests (unseen keys 0) with stream-static
    joins, written through the file sink."""
    encoded = attach_target_rates(requests, tables, unseen=0.0).select(
        "click_id", *[spec.output for spec in tables])
    w = encoded.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now).start()
