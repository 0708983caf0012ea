"""Exactly-once table output for ``foreachBatch``.

Spark replays an uncommitted micro-batch with the same batch id after a restart. The writer
stores each attempt of batch ``n`` in a fresh folder ``<path>/batch_id=n/attempt=<id>`` and,
once the data is written, records the attempt under ``<path>/_commits/batch_id=n``. A
replayed batch that is already recorded is skipped (one small folder is read, however long
the stream has run); an attempt that never got recorded is ignored by readers. Nothing is
ever overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _read_commits(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err.getCondition() or err):
            return None
        raise


class BatchTableWriter:
    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.commits = f"{self.path}/_commits"

    def _committed(self, spark: SparkSession, batch_id: int) -> bool:
        log = _read_commits(spark, f"{self.commits}/batch_id={batch_id}")
        return log is not None and log.limit(1).count() > 0

    def write(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        if self._committed(spark, batch_id):
            return
        # a leading letter keeps partition discovery from reading the id as a number
        attempt = "a" + uuid.uuid4().hex
        df.write.mode("errorifexists").parquet(f"{self.path}/batch_id={batch_id}/attempt={attempt}")
        spark.createDataFrame([(attempt,)], "attempt string") \
            .write.mode("append").parquet(f"{self.commits}/batch_id={batch_id}")

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        self.write(df, batch_id)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All committed batch outputs under ``path``, with their ``batch_id``."""
    path = path.rstrip("/")
    data = spark.read.option("basePath", path).parquet(f"{path}/batch_id=*/attempt=*")
    data = data.withColumns({"batch_id": F.col("batch_id").cast("long"),
                             "attempt": F.col("attempt").cast("string")})
    done = _read_commits(spark, f"{path}/_commits")
    if done is None:
        return data.limit(0).drop("attempt")
    batch = F.col("batch_id").cast("long").alias("batch_id")
    first = done.groupBy(batch).agg(F.min("attempt").alias("attempt"))
    return data.join(first, ["batch_id", "attempt"], "left_semi").drop("attempt")


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """For update-mode outputs: the row of each key from its latest batch."""
    values = [c for c in batches.columns if c not in keys and c != "batch_id"]
    latest = batches.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
