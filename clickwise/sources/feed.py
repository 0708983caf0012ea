"""Raw comma-separated click feeds.

``read_click_csv`` reads delivered CSV files by their headers with declared types.
``classify_feed_lines`` works on landed feed lines (file name, line number, text): it binds
each file's fields to columns by that file's header, validates every field and labels each
line ``valid``, ``rejected`` (with a reason) or ``skipped`` (empty lines, repeated headers).
All of it is column expressions: the join to the per-file header table is the only shuffle,
and adaptive execution broadcasts the header table when it is small.

Rules:

* the header is line 1 without a leading byte-order mark and trailing carriage return;
* other lines lose one trailing carriage return; empty lines and header repeats are skipped;
* fields are split on commas, space-trimmed and stripped of one pair of enclosing quotes;
* a line is rejected for ``field_count`` when its field count differs from the header's,
  else ``missing_value`` when ip, click_time or is_attributed is empty, else ``bad_value``
  when a code is not plain decimal digits within its type, a time is not a real
  ``YYYY-MM-DD HH:MM:SS`` or the label is not 0 or 1;
* empty fields become NULL, as does click_id in files without that column.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.session import cut_lineage

# Code columns and the largest value of their type.
INT_CODES = ["ip", "app", "device", "os", "channel"]
INT_MAX = "2147483647"
BIGINT_MAX = "9223372036854775807"
# \A and \z, as $ also matches before a final line terminator.
TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
REQUIRED = ["ip", "click_time", "is_attributed"]

PARSED_COLUMNS = ["file_name", "line_no", "click_id", "ip", "app", "device", "os", "channel",
                  "click_time", "attributed_time", "is_attributed"]

CSV_CLICK_SCHEMA = T.StructType([
    T.StructField("click_id", T.LongType()),
    T.StructField("ip", T.IntegerType()),
    T.StructField("app", T.IntegerType()),
    T.StructField("device", T.IntegerType()),
    T.StructField("os", T.IntegerType()),
    T.StructField("channel", T.IntegerType()),
    T.StructField("click_time", T.TimestampNTZType()),
    T.StructField("attributed_time", T.TimestampNTZType()),
    T.StructField("is_attributed", T.IntegerType()),
])


def _file_headers(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(file, header) of every text file under ``path``: its first line, without a leading
    byte-order mark and trailing carriage return."""
    line = F.regexp_replace(F.regexp_replace("value", "\\A\ufeff", ""), r"\r\z", "")
    first = spark.read.text(path).where(F.col("_metadata.file_block_start") == 0).select(
        F.col("_metadata.file_path").alias("file"), line.alias("line"), F.monotonically_increasing_id().alias("at"))
    # File paths come in URI form; readers take them as they are.
    return [(unquote(file), header)
            for file, header in first.groupBy("file").agg(F.min_by("line", "at")).orderBy("file").collect()]


def read_click_csv(spark: SparkSession, path: str, schema: T.StructType = CSV_CLICK_SCHEMA,
                   optional: tuple[str, ...] = ("click_id",)) -> DataFrame:
    """Read comma-separated click files, binding fields to columns by each file's header.

    Files may order their columns differently and leave out the ``optional`` ones, which are
    then NULL. A header that lacks another column or has an unknown one raises an error that
    names the file. Files with the same header are read together; only headers and file names
    reach the driver."""
    layouts: dict[str, list[str]] = {}
    for file, header in _file_headers(spark, path):
        names = [n.strip() for n in header.split(",")]
        if len(set(names)) < len(names) or set(names) - set(schema.names) \
                or set(schema.names) - set(names) - set(optional):
            raise ValueError(f"{file}: unknown header {header!r}")
        layouts.setdefault(",".join(names), []).append(file)
    whole = spark.createDataFrame([], schema)
    for header, files in layouts.items():
        layout = T.StructType([schema[n] for n in header.split(",")])
        part = (spark.read.schema(layout).option("header", True)
                .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(files))
        whole = whole.unionByName(part, allowMissingColumns=True)
    return whole


def _digits_within(v: Column, max_digits: str) -> Column:
    stripped = F.regexp_replace(v, r"\A0+(?=.)", "")
    n = F.length(stripped)
    return v.rlike(r"\A[0-9]+\z") & ((n < len(max_digits)) | ((n == len(max_digits)) & (stripped <= F.lit(max_digits))))


def _real_time(v: Column) -> Column:
    parsed = F.try_make_timestamp_ntz(
        F.substring(v, 1, 4).try_cast("int"), F.substring(v, 6, 2).try_cast("int"), F.substring(v, 9, 2).try_cast("int"),
        F.substring(v, 12, 2).try_cast("int"), F.substring(v, 15, 2).try_cast("int"), F.substring(v, 18, 2).try_cast("int"))
    return v.rlike(TIME_PATTERN) & (F.substring(v, 18, 2).try_cast("int") < 60) & parsed.isNotNull()


def _to_time(v: Column) -> Column:
    return F.try_make_timestamp_ntz(
        F.substring(v, 1, 4).try_cast("int"), F.substring(v, 6, 2).try_cast("int"), F.substring(v, 9, 2).try_cast("int"),
        F.substring(v, 12, 2).try_cast("int"), F.substring(v, 15, 2).try_cast("int"), F.substring(v, 18, 2).try_cast("int"))


def feed_headers(lines: DataFrame) -> DataFrame:
    """(file_name, header, names): line 1 of each file, normalised and split."""
    header = F.regexp_replace(F.regexp_replace(F.col("line"), "^﻿", ""), r"\r\z", "")
    return lines.where(F.col("line_no") == 1).select(
        "file_name", header.alias("header"),
        F.transform(F.split(header, ",", -1), lambda x: F.trim(x)).alias("names"))


def classify_feed_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line with ``status``, ``reason`` and the typed click columns."""
    # Stored first, so its size is known and the lines needn't be shuffled to meet it.
    headers = cut_lineage(feed_headers(lines))
    body = lines.where(F.col("line_no") > 1).join(headers, "file_name")
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    fields = F.transform(F.split(text, ",", -1),
                         lambda f: F.regexp_replace(F.trim(f), r'(?s)\A"(.*)"\z', "$1"))
    body = body.withColumns({"_text": text, "_fields": fields})

    def field(name: str) -> Column:
        pos = F.array_position(F.col("names"), F.lit(name))
        return F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int")))

    raw = {c: field(c) for c in ["click_id", *INT_CODES, "click_time", "attributed_time", "is_attributed"]}
    body = body.withColumns({f"_r_{c}": v for c, v in raw.items()})

    def empty(c: str) -> Column:
        return F.col(f"_r_{c}").isNull() | (F.col(f"_r_{c}") == "")

    ok = F.lit(True)
    for c in INT_CODES:
        ok = ok & (empty(c) | _digits_within(F.col(f"_r_{c}"), INT_MAX))
    ok = ok & (empty("click_id") | _digits_within(F.col("_r_click_id"), BIGINT_MAX))
    ok = ok & _real_time(F.col("_r_click_time"))
    ok = ok & (empty("attributed_time") | _real_time(F.col("_r_attributed_time")))
    ok = ok & F.col("_r_is_attributed").isin("0", "1")

    skipped = (F.col("_text") == "") | (F.col("_text") == F.col("header"))
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | empty(c)
    reason = (F.when(skipped, F.lit(None))
              .when(F.size("_fields") != F.size("names"), F.lit("field_count"))
              .when(missing, F.lit("missing_value"))
              .when(~ok, F.lit("bad_value")))
    status = F.when(skipped, F.lit("skipped")).when(reason.isNotNull(), F.lit("rejected")).otherwise(F.lit("valid"))
    body = body.withColumns({"reason": reason, "status": status})

    def typed(c: str, kind: str) -> Column:
        v = F.col(f"_r_{c}")
        valid = F.col("status") == "valid"
        value = F.when(valid & ~empty(c), v)
        if kind == "time":
            return F.when(valid & ~empty(c), _to_time(v))
        return value.try_cast(kind)

    out = body.select(
        "file_name", "line_no", "line", "status", "reason",
        typed("click_id", "bigint").alias("click_id"),
        *[typed(c, "int").alias(c) for c in INT_CODES],
        typed("click_time", "time").alias("click_time"),
        typed("attributed_time", "time").alias("attributed_time"),
        typed("is_attributed", "int").alias("is_attributed"))
    return out


def valid_clicks(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "valid").select(*PARSED_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "rejected").select("file_name", "line_no", "line", "reason")


def file_summary(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """Per file: header, lines, valid, rejected and skipped counts."""
    counts = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_body"),
        F.count(F.when(F.col("status") == "valid", 1)).alias("valid"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected"),
        F.count(F.when(F.col("status") == "skipped", 1)).alias("skipped"))
    return feed_headers(lines).join(counts, "file_name", "left").select(
        "file_name", "header", (F.coalesce("_body", F.lit(0)) + 1).cast("bigint").alias("lines"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("valid", "rejected", "skipped")])


def ingest_feed(lines: DataFrame, path: str) -> DataFrame:
    """Classify once and write every line under ``path`` partitioned by status, so valid
    rows and quarantined lines land in one pass; returns the table as stored."""
    classified, folder = classify_feed_lines(lines), f"{path.rstrip('/')}/lines"
    classified.write.partitionBy("status").parquet(folder)
    return lines.sparkSession.read.schema(classified.schema).parquet(folder)
