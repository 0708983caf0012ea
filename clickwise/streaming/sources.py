"""Streaming readers for landed Parquet files (one file per arrival)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.sources.tables import AD_CLICKS_SCHEMA, FEED_LINES_SCHEMA, SCORE_REQUESTS_SCHEMA


def _stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def click_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _stream(spark, path, AD_CLICKS_SCHEMA, max_files_per_trigger)


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _stream(spark, path, SCORE_REQUESTS_SCHEMA, max_files_per_trigger)


def feed_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _stream(spark, path, FEED_LINES_SCHEMA, max_files_per_trigger)
