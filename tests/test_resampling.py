import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from clickwise.plans import resampling as rs
from clickwise.sources.tables import read_with_row_key
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["clicks", "ad clicks", "50% + more", "größe"])
def test_row_keys_of_partitioned_tables(spark, tmp_path, folder):
    path = str(tmp_path / folder)
    spark.range(400).withColumn("part", F.col("id") % 4).coalesce(1).write.partitionBy("part").parquet(path)
    keyed = read_with_row_key(spark, path)
    assert keyed.select("_row_key").distinct().count() == 400


def test_poisson_sample_bounds(spark, sf_mid):
    r = duck("SELECT count(*) n FROM ad_clicks", sf_mid).n[0]
    f = 0.05
    m = rs.poisson_sample_clicks(spark, sf_mid, f).count()
    assert abs(m - f * r) <= 4 * math.sqrt(f * r) + 2


def test_rebalance(spark, odd_dir):
    out = rs.rebalance_training_set(spark, odd_dir)
    assert out.rdd.getNumPartitions() == 4
    counts = duck("SELECT count(*) FILTER (WHERE is_attributed = 1) p FROM ad_clicks", odd_dir)
    p = int(counts.p[0])
    pos = out.where("is_attributed = 1")
    neg = out.where("is_attributed = 0")
    assert pos.count() == p
    src = spark.read.parquet(f"{odd_dir}/ad_clicks.parquet")
    assert pos.exceptAll(src.where("is_attributed = 1")).count() == 0
    m = neg.count()
    assert abs(m - p) <= 4 * math.sqrt(p) + 2
    assert neg.subtract(src).count() == 0


def test_upsample(spark, sf_mid):
    out = rs.upsample_minority(spark, sf_mid)
    c = duck("SELECT count(*) FILTER (WHERE is_attributed = 0) n FROM ad_clicks", sf_mid)
    n = int(c.n[0])
    assert out.where("is_attributed = 0").count() == n
    m = out.where("is_attributed = 1").count()
    assert abs(m - n) <= 4 * math.sqrt(n) + 2
    copies = out.where("is_attributed = 1").groupBy("click_id", "ingest_time").agg(
        F.max("copy").alias("mx"), F.count(F.lit(1)).alias("c"))
    assert copies.where("mx + 1 > c").count() == 0


def test_shuffle_keeps_multiset(spark, odd_dir):
    out = rs.shuffled_clicks(spark, odd_dir)
    src = spark.read.parquet(f"{odd_dir}/ad_clicks.parquet")
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0


def test_row_keys_are_unique_in_partition_folders(spark, tmp_path):
    from pyspark.sql import functions as F

    from clickwise.sources.tables import read_with_row_key
    path = str(tmp_path / "table")
    spark.range(4000).withColumn("part", F.col("id") % 4).coalesce(1).write.partitionBy("part").parquet(path)
    assert read_with_row_key(spark, path).select("_row_key").distinct().count() == 4000
