"""Declared schemas and readers for the click tables.

Reading with a declared schema skips inference and fails fast when a file drifts from the
declared layout. Readers return lazy DataFrames: Catalyst prunes columns and pushes filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLICK_COLUMNS = [
    "click_id", "ip", "app", "device", "os", "channel",
    "click_time", "attributed_time", "is_attributed", "ingest_time",
]

AD_CLICKS_SCHEMA = T.StructType([
    T.StructField("click_id", T.LongType()),
    T.StructField("ip", T.IntegerType()),
    T.StructField("app", T.IntegerType()),
    T.StructField("device", T.IntegerType()),
    T.StructField("os", T.IntegerType()),
    T.StructField("channel", T.IntegerType()),
    T.StructField("click_time", T.TimestampNTZType()),
    T.StructField("attributed_time", T.TimestampNTZType()),
    T.StructField("is_attributed", T.IntegerType()),
    T.StructField("ingest_time", T.TimestampNTZType()),
])

SCORE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("click_id", T.LongType()),
    T.StructField("ip", T.IntegerType()),
    T.StructField("app", T.IntegerType()),
    T.StructField("device", T.IntegerType()),
    T.StructField("os", T.IntegerType()),
    T.StructField("channel", T.IntegerType()),
    T.StructField("click_time", T.TimestampNTZType()),
])

SCORED_HOLDOUT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("click_id", T.LongType()),
    T.StructField("is_attributed", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "ad_clicks": AD_CLICKS_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "scored_holdout": SCORED_HOLDOUT_SCHEMA,
    "click_csv_lines": FEED_LINES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_with_row_key(spark: SparkSession, path: str, schema: T.StructType | None = None,
                      key_col: str = "_row_key") -> DataFrame:
    """Read a Parquet table and add a stable 64-bit key per stored record.

    The key hashes the file's path below the table's folder, partition folders included, and
    the record's position in that file. It is the same on every rerun, under any split and
    wherever the table lies, and exact repeats of a row still get different keys. Sampling
    draws from it.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    cols = df.columns
    folder = f"/{path.rstrip('/').rpartition('/')[2]}/"
    # Spark reports paths in URI form, in which spaces and the like are escaped but a plus is itself.
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    at = F.locate(folder, file)
    # Of a table that is a single file, only the name is left.
    below = F.when(at > 0, F.substring(file, at + len(folder), F.length(file))).otherwise(
        F.col("_metadata.file_name"))
    return df.select(*cols, F.xxhash64(below, F.col("_metadata.row_index")).alias(key_col))
