"""Session defaults and shared-folder helpers.

The library never creates a SparkSession on its own; callers own it. ``build_session`` exists
for command-line runs and tests. Lineage cuts and job outputs go to the shared folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast decisions from measured
# sizes, skewed-partition splitting, partition coalescing toward 256 MB shuffle partitions),
# 256 MB scan splits, and a UTC session clock.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "clickwise",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, or None when none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir()
    return None


def run_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; name a shared folder for job outputs"
        )
    return f"{root.rstrip('/')}/clickwise/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` so later stages and retries do not recompute its whole plan.

    With a shared checkpoint folder the rows are written once as a Parquet table there and
    read back: the plan runs a single time, the copy survives lost executors, and later
    scans prune columns and push filters. Without one the rows of a local session are
    persisted in memory and on disk; on a cluster that would not survive a lost executor, so
    the setting is asked for.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if root:
        path = f"{root.rstrip('/')}/clickwise/materialized/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.parquet(path)
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir is not set; name a folder that all machines share")
    return df.persist(StorageLevel.MEMORY_AND_DISK)
