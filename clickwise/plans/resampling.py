"""Sampling jobs over the click log: Poisson sampling, class rebalancing and shuffling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import sampling
from clickwise.sources.tables import AD_CLICKS_SCHEMA, CLICK_COLUMNS, read_with_row_key, table_path

ROW_KEY = "_row_key"


def keyed_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The click log with a stable per-record key for repeatable draws."""
    return read_with_row_key(spark, table_path(base_dir, "ad_clicks"), AD_CLICKS_SCHEMA, ROW_KEY)


def poisson_sample_clicks(spark: SparkSession, base_dir: str, fraction: float = 0.05,
                          seed: int = 42) -> DataFrame:
    """Each click drawn a Poisson(fraction) number of times, repeatable for a seed."""
    return sampling.poisson_replicate(keyed_clicks(spark, base_dir), fraction, seed, ROW_KEY) \
        .select(*CLICK_COLUMNS)


def labelled_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return keyed_clicks(spark, base_dir).where(F.col("is_attributed").isNotNull())


def rebalance_training_set(spark: SparkSession, base_dir: str, seed: int = 42,
                           num_partitions: int = 4) -> DataFrame:
    """Keep every positive, draw negatives with replacement at the class ratio (seed 42),
    then put the rows in random order across ``num_partitions`` partitions."""
    balanced = sampling.downsample_majority(labelled_clicks(spark, base_dir), "is_attributed", seed, ROW_KEY)
    ordered = sampling.random_order(balanced, seed, F.col(ROW_KEY), num_partitions)
    return ordered.select(*CLICK_COLUMNS)


def upsample_minority(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Keep every negative, draw positives with replacement at the inverse class ratio;
    ``copy`` numbers each positive's copies."""
    up = sampling.upsample_minority(labelled_clicks(spark, base_dir), "is_attributed", seed, ROW_KEY)
    return up.select(*CLICK_COLUMNS, "copy")


def shuffled_clicks(spark: SparkSession, base_dir: str, seed: int = 7) -> DataFrame:
    """Every click row, unchanged, in a random global order."""
    return sampling.random_order(keyed_clicks(spark, base_dir), seed, F.col(ROW_KEY)).select(*CLICK_COLUMNS)
