"""Near-duplicate embeddings by binary codes of randomly rotated vectors.

Each unit vector is rotated at random and kept as the signs of its coordinates, with one
correction factor: the cosine f between the vector and its signs. The inner product of the
signs with another rotated vector, divided by f, is an unbiased estimate of the cosine c. Its
error is at most sqrt(1 - f*f) / f * sqrt(1 - c*c), whatever the rotation, so a pair whose
estimate is too low for the wanted cosine is ruled out with certainty. All other pairs are
computed again exactly, so no link is lost and none is wrong.

Equal vectors are compared once. The distinct ones are dealt to buckets by the signs of random
projections, in as many tables of buckets as a wanted miss rate needs, so work grows a little
faster than the rows and not with their square. A bucket above a size is compared in blocks by
several tasks. Tasks report link counts and enough links to connect what belongs together, not
the pairs; a pair that shares several buckets counts in the first one only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.components import connected_components, join_labels
from clickwise.session import cut_lineage

#: Vectors in a bucket on average, at most, and in a block that one task holds.
BUCKET_ROWS = 2048
BLOCK_ROWS = 4096
_ROWS_AT_ONCE = 512
_PAIRS_AT_ONCE = 1 << 18


def bucket_plan(rows: int, least: float, miss: float) -> tuple[int, int]:
    """(tables, bits): signs that name a bucket, and tables of buckets so that a pair with a
    cosine of ``least`` shares none with a probability of at most ``miss``.

    A random projection gives both vectors the same sign with probability 1 - angle / pi."""
    bits = max(0, math.ceil(math.log2(max(1, rows) / BUCKET_ROWS)))
    together = (1 - math.acos(least) / math.pi) ** bits
    return (1 if together == 1 else math.ceil(math.log(miss) / math.log1p(-together))), bits


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors as rows, scaled by powers of two, which changes no cosine and avoids overflow."""
    values = np.asarray(pc.list_flatten(column), np.float64).reshape(-1, size)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1))[1][:, None])


def _encode(tables: int, bits: int):
    """Add to each vector its sign code, the code's correction factor and its bucket per table."""
    weights = 1 << np.arange(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                unit = _matrix(part["vector"], size)
                unit /= np.linalg.norm(unit, axis=1)[:, None]
                turned = unit @ _rotation(size)
                planes = np.random.default_rng([size, bits]).standard_normal((size, tables * bits))
                buckets = ((unit @ planes > 0).reshape(len(unit), tables, bits) @ weights).astype(np.int32)
                more = (pa.array([c.tobytes() for c in np.packbits(turned > 0, axis=1)], pa.binary()),
                        pa.array(np.abs(turned).sum(axis=1) / math.sqrt(size)),
                        pa.array(list(buckets), pa.list_(pa.int32())))
                yield pa.record_batch([*part.columns, *more], [*part.schema.names, "code", "factor", "buckets"])
    return run


class _Block:
    def __init__(self, table: pa.Table, size: int):
        self.ids, self.copies = table["id"].to_numpy(), table["copies"].to_numpy()
        self.vectors = _matrix(table["vector"], size)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.turned = (self.vectors / self.norms[:, None] @ _rotation(size)).astype(np.float32)
        codes = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint8).reshape(len(self.ids), -1)
        factor = table["factor"].to_numpy()
        self.codes = ((np.unpackbits(codes, axis=1, count=size) * 2.0 - 1)
                      / (math.sqrt(size) * factor[:, None])).astype(np.float32)
        self.slack = np.sqrt(np.maximum(0, 1 - factor ** 2)) / factor
        self.buckets = np.asarray(pc.list_flatten(table["buckets"])).reshape(len(self.ids), -1)


def _matches(x: _Block, y: _Block, least: float, number: int):
    """Index pairs with a cosine of at least ``least`` that no table before ``number`` brings
    together, in parts."""
    bound = (least - x.slack * math.sqrt(1 - least * least) - 1e-4).astype(np.float32)
    for at in range(0, len(x.ids), _ROWS_AT_ONCE):
        estimate = x.codes[at:at + _ROWS_AT_ONCE] @ y.turned.T
        left, right = np.nonzero(estimate >= bound[at:at + _ROWS_AT_ONCE, None])
        left += at
        if x is y:
            left, right = left[left < right], right[left < right]
        for part in range(0, len(left), _PAIRS_AT_ONCE):
            i, j = left[part:part + _PAIRS_AT_ONCE], right[part:part + _PAIRS_AT_ONCE]
            cosine = np.einsum("ij,ij->i", x.vectors[i], y.vectors[j]) / (x.norms[i] * y.norms[j])
            i, j = i[cosine >= least], j[cosine >= least]
            new = ~(x.buckets[i, :number] == y.buckets[j, :number]).any(axis=1)
            yield i[new], j[new]


def _link(least: float):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        size, number, _, low, high = (k.as_py() for k in key)
        x = y = _Block(table.filter(pc.field("block") == low), size)
        if low != high:
            y = _Block(table.filter(pc.field("block") == high), size)
        shift = 0 if x is y else len(x.ids)
        ids = x.ids if x is y else np.concatenate([x.ids, y.ids])
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for i, j in _matches(x, y, least, number):
            np.add.at(links, i, y.copies[j])
            np.add.at(links, j + shift, x.copies[i])
            join_labels(label, i, j + shift)
        hit = np.flatnonzero(links)
        return pa.table({"a": ids[hit], "b": ids[label[hit]], "links": links[hit]})
    return run


def _deal(encoded: DataFrame) -> DataFrame:
    """Each vector once per table, and in a bucket of several blocks once per pair of blocks."""
    bucket = ["size", "number", "bucket"]
    dealt = encoded.select("*", F.posexplode("buckets").alias("number", "bucket"))
    large = dealt.groupBy(*bucket).count().where(F.col("count") > BLOCK_ROWS)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK_ROWS), F.lit(1)).cast("int")
    return (dealt.join(large, bucket, "left").withColumn("blocks", blocks)
            .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
            .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("block", "partner"), "high": F.greatest("block", "partner")})
            .drop("count", "blocks", "partner"))


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 least: float = 0.9, miss: float = 0.01) -> DataFrame:
    """(id, links, component) per row: how many other rows are found with a cosine of at least
    ``least``, and the smallest id that it reaches over such links.

    No link is below ``least``. A pair at exactly that cosine is missed with a probability of at
    most ``miss``, closer pairs far less often, equal vectors never; up to ``BUCKET_ROWS``
    distinct vectors all pairs are compared. Null and zero vectors and those with null or
    non-finite components link with nothing, as do vectors of different lengths. Ids are whole
    numbers and unique.
    """
    x = F.col("vector")
    sound = F.coalesce(
        F.exists(x, lambda v: v != 0)
        & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))), F.lit(False))
    kind = vectors.schema[vector_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"),
                          F.col(vector_col).cast(kind if kind == "array<float>" else "array<double>").alias("vector"))
    whole = rows.where(sound)
    distinct = cut_lineage(whole.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                           .withColumn("size", F.size("vector")))
    encoded = distinct.mapInArrow(
        _encode(*bucket_plan(distinct.count(), least, miss)),
        f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in distinct.schema)}, "
        "code binary, factor double, buckets array<int>")
    found = cut_lineage(_deal(cut_lineage(encoded)).groupBy("size", "number", "bucket", "low", "high")
                        .applyInArrow(_link(least), "a bigint, b bigint, links bigint"))
    links = found.groupBy("a").agg(F.sum("links").alias("more"))
    nodes = (distinct.join(links, F.col("id") == F.col("a"), "left")
             .join(connected_components(found.select("a", "b")), F.col("id") == F.col("node"), "left")
             .select("vector", (F.coalesce("more", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "id").alias("component")))
    linked = whole.join(nodes, "vector").select("id", "links", "component")
    return linked.union(rows.where(~sound).select("id", F.lit(0).cast("bigint"), "id"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's links at a cosine of 0.9 or more, its group, and whether it is the one kept."""
    table = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return link_vectors(table).select(
        F.col("id").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"))
