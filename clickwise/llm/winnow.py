"""Document fingerprints by winnowing.

The rolling hash of every ``gram`` bytes is taken, and of each ``window`` neighbouring hashes the
smallest is kept, the rightmost on ties. Two texts that share a passage of at least
``gram + window - 1`` bytes share a fingerprint hash, whatever surrounds the passage, and the
kept positions tell where it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.shards import shard_edges, shard_of, text_bytes
from clickwise.llm.texts import (
    byte_view, distinct_runs, gram_hashes, prefix_sums, slices, span_hashes, window_minima,
)

GRAM = 12
WINDOW = 24
SHARD_BYTES = 4 << 20


def winnow(texts: pa.Array, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, position, 32-bit hash) of the kept grams of each text, in text order.

    A text with fewer grams than a window keeps the smallest of them, one shorter than a gram
    is hashed whole, and an empty or null one keeps nothing."""
    data, offsets = byte_view(texts)
    length, found = gram + window - 1, [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for a, b in slices(offsets):
        part = data[offsets[a]:offsets[b]]
        starts = offsets[a:b + 1] - offsets[a]
        sizes = np.diff(starts)
        sums = prefix_sums(part)
        hashes = gram_hashes(sums, gram)
        at = window_minima(hashes, window)
        row = np.repeat(np.arange(b - a), sizes)
        at = distinct_runs(at[row[:len(at)] == row[length - 1:length - 1 + len(at)]]) if len(at) else at
        short = np.flatnonzero((sizes > 0) & (sizes < length))
        some = [starts[i] + max(0, n - 1 - int(np.argmin(hashes[starts[i]:starts[i] + n][::-1])))
                if (n := sizes[i] - gram + 1) > 0 else starts[i] for i in short.tolist()]
        at = np.sort(np.concatenate((at, np.array(some, np.int64))))
        ends = np.minimum(at + gram, starts[1:][row[at]] if len(at) else at)
        found.append((a + row[at], at - starts[row[at]], span_hashes(sums, at, ends)))
    rows, positions, hashes = map(np.concatenate, zip(*found))
    return rows, positions, hashes >> np.uint64(32)


def keep_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", gram: int = GRAM,
                      window: int = WINDOW) -> DataFrame:
    """(id, position, hash) of every kept gram; positions are byte offsets in the UTF-8 text.

    Documents that share ``gram + window - 1`` bytes share a hash, at positions within the shared
    passage. Empty and null texts keep nothing, and rows with the same id aren't told apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, positions, hashes = winnow(batch.column(1), gram, window)
            yield pa.record_batch([batch.column(0).take(pa.array(rows)), pa.array(positions, pa.int64()),
                                   pa.array(hashes.astype(np.int64), pa.int64())], ["id", "position", "hash"])
    return docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(run, "id bigint, position bigint, hash bigint")


def likeness(keys: np.ndarray, others: np.ndarray, rows: int) -> np.ndarray:
    """Jaccard likeness of two fingerprint sets for each row; keys hold the row above a hash of
    32 bits. Two empty fingerprints are alike."""
    keys, others = np.unique(keys), np.unique(others)
    count = lambda k: np.bincount((k >> np.uint64(32)).astype(np.int64), minlength=rows)
    both = count(np.intersect1d(keys, others, assume_unique=True))
    either = count(keys) + count(others) - both
    return np.where(either == 0, 1.0, both / np.maximum(either, 1))


def _keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return rows.astype(np.uint64) << np.uint64(32) | hashes


def _strings(rows: np.ndarray, hashes: np.ndarray, n: int) -> list[str]:
    """Each row's hashes in text order, 8 hex digits each."""
    line = hashes.astype(">u4").tobytes().hex()
    cuts = (np.searchsorted(rows, np.arange(n + 1)) * 8).tolist()
    return [line[a:b] for a, b in zip(cuts, cuts[1:])]


def _compare(id_col: str, text_col: str):
    """One shard: fingerprint each document, its edited text and the document that follows it
    in descending order of ids. The follower of a shard's last document comes as a guest."""
    def run(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(
            table, [(id_col, "ascending"), (text_col, "ascending")], null_placement="at_start"))
        home = pc.equal(table["_shard"], table["_home"])
        guest = table.filter(pc.invert(home))[text_col].to_pylist()
        table = table.filter(home)
        texts = [t or "" for t in table[text_col].to_pylist()]
        n = len(texts)
        follower = [guest[-1] or "" if guest else texts[-1], *texts] if n else []
        halves = [len(t) // 2 for t in texts]
        edited = [t[:len(t) - h] + f[:h] for t, f, h in zip(texts, follower, halves)]
        rows, _, hashes = winnow(pa.array([*follower[:1], *texts], pa.large_string()))
        new_rows, _, new = winnow(pa.array(edited, pa.large_string()))
        own, after = rows > 0, rows < n
        own_keys = _keys(rows[own] - 1, hashes[own])
        return pa.table({
            "id": table[id_col].cast(pa.int64()), "n_chars": pa.array(map(len, texts), pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array(_strings(rows[own] - 1, hashes[own], n), pa.string()),
            "edited_fingerprint": pa.array(_strings(new_rows, new, n), pa.string()),
            "near_edited": likeness(own_keys, _keys(new_rows, new), n),
            "near_next": likeness(own_keys, _keys(rows[after], hashes[after]), n)})
    return run


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each document and of an edited text, whose second half is replaced by the
    start of the next document in descending order of ids (after the last: the first).

    Equal texts have equal fingerprints. Null texts are empty, null ids come last, and rows
    with the same id are ordered by their text. Each shard gets one document of another, so
    the texts are moved once.
    """
    docs = docs.select(id_col, text_col)
    edges = shard_edges(docs, id_col, text_bytes(docs, text_col), SHARD_BYTES)
    homed = docs.withColumn("_home", shard_of(edges, F.col(id_col)))
    # One row per shard: the greatest id of each is the follower of the next shard's smallest.
    tops = homed.groupBy("_home").agg(F.max(id_col).alias("top")).orderBy("_home").collect()
    shards = [r["_home"] for r in tops]
    send = docs.sparkSession.createDataFrame(
        [(r["top"], to) for r, to in zip(tops, shards[1:] + shards[:1]) if to != r["_home"]],
        "_top bigint, _guest_of int")
    guests = F.when(F.col("_guest_of").isNull(), F.array("_home")).otherwise(F.array("_home", "_guest_of"))
    dealt = (homed.join(F.broadcast(send), F.col(id_col).eqNullSafe(F.col("_top")), "left")
             .select(id_col, text_col, "_home", F.explode(guests).alias("_shard")))
    return dealt.groupBy("_shard").applyInArrow(
        _compare(id_col, text_col), "id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document, and how alike they stay after half the text changes."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return compare_with_next(docs).withColumnRenamed("id", "doc_id")
