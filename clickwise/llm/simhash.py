"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Two 64-bit fingerprints that differ in at most d bits agree on at least one of d + 1 blocks of
bits. Each distinct fingerprint is sent once per block to the task that holds the others with
the same bits there. Within such a group the fingerprints are sorted by their Gray rank, so
neighbours differ in few bits; runs of neighbours become nodes that keep the bits shared by
all below them, and runs of nodes become upper nodes. Two nodes whose shared bits already
differ in more than d places are dropped with everything below them, so few fingerprints are
compared one by one. A group reports links that connect it, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.components import connected_components, join_labels
from clickwise.session import cut_lineage

_BITS = 64
_FAN_OUT = 8
_PAIRS_AT_ONCE = 1 << 20
_SHINGLES_AT_ONCE = 1 << 16

# Groups above this many fingerprints are dealt out anew by further blocks of bits.
GROUP_LIMIT = 200_000

# Each byte's bits, highest first, spread over the eight bytes of a word for counting.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64)[:, 0]


def _bit_counts(digests: bytes) -> np.ndarray:
    spread = _SPREAD[np.frombuffer(digests, np.uint8).reshape(-1, 8)]
    sums = np.add.reduceat(spread, np.arange(0, len(spread), 255), axis=0)
    return sums.view(np.uint8).reshape(-1, _BITS).sum(axis=0, dtype=np.int64)


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text as a signed 64-bit number: a bit is 1 if it is set in over half of the
    XXH64 hashes of the word shingles, repeats included. A-Z are lower-cased; words end at
    ASCII white space. Fewer words than a shingle form one; no words give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n, size = max(1, len(words) - shingle_words + 1), min(shingle_words, len(words))
    counts, digest = np.zeros(_BITS, np.int64), xxhash.xxh64_digest
    for at in range(0, n, _SHINGLES_AT_ONCE):
        some = words[at:min(n, at + _SHINGLES_AT_ONCE) + size - 1]
        line = b" ".join(some)
        ends = list(accumulate(map(len, some), lambda a, b: a + b + 1))
        starts = [0, *(e + 1 for e in ends)]
        counts += _bit_counts(b"".join([digest(line[a:b], seed) for a, b in zip(starts, ends[size - 1:])]))
    return int(np.packbits(counts * 2 > n).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fp) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], ["id", "fp"])
    return docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(run, "id bigint, fp bigint")


def _gray_rank(bits: np.ndarray) -> np.ndarray:
    rank = bits.copy()
    for step in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(step)
    return rank


class _GrayIndex:
    """Nodes over fingerprints sorted by (group, Gray rank), from the leaves to one root a group.

    Level 0 are the fingerprints. A node of an upper level covers up to ``_FAN_OUT`` neighbours
    of one group and keeps the bits on which all of them agree (``mask``) and their values."""

    def __init__(self, bits: np.ndarray, group: np.ndarray):
        self.levels = [(bits, np.full(len(bits), ~np.uint64(0)), None)]
        ones, zeros = bits, ~bits
        while len(group) and (group[1:] == group[:-1]).any():
            new_group = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
            within = np.arange(len(group)) - np.repeat(new_group, np.diff(np.append(new_group, len(group))))
            first = np.flatnonzero(within % _FAN_OUT == 0)
            ones, zeros = np.bitwise_and.reduceat(ones, first), np.bitwise_and.reduceat(zeros, first)
            self.levels.append((ones, ones | zeros, np.append(first, len(group))))
            group = group[first]

    def pairs(self, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of fingerprints of one group within ``distance`` bits, in parts."""
        roots = np.arange(len(self.levels[-1][0]))
        stack = [(len(self.levels) - 1, roots, roots)]
        while stack:
            level, x, y = stack.pop()
            if level == 0:
                yield x, y
                continue
            first = self.levels[level][2]
            wide, high = first[x + 1] - first[x], first[y + 1] - first[y]
            sizes = np.cumsum(wide * high)
            if len(x) > 1 and sizes[-1] > _PAIRS_AT_ONCE:
                half = len(x) // 2
                stack += [(level, x[:half], y[:half]), (level, x[half:], y[half:])]
                continue
            pair = np.repeat(np.arange(len(x)), wide * high)
            nth = np.arange(len(pair)) - np.repeat(sizes - wide * high, wide * high)
            below_x, below_y = first[x][pair] + nth // high[pair], first[y][pair] + nth % high[pair]
            value, mask, _ = self.levels[level - 1]
            keep = below_x < below_y if level == 1 else below_x <= below_y
            differ = (value[below_x] ^ value[below_y]) & mask[below_x] & mask[below_y]
            keep &= np.bitwise_count(differ) <= distance
            if keep.any():
                stack.append((level - 1, below_x[keep], below_y[keep]))


def _links(distance: int):
    """Links (a, b) between the documents of one group's fingerprints, enough to connect all
    that are within ``distance`` of each other."""
    def connect(key: np.ndarray, fp: np.ndarray, doc: np.ndarray) -> pa.RecordBatch:
        bits = fp.view(np.uint64)
        order = np.lexsort((_gray_rank(bits), key))
        key, bits, doc = key[order], bits[order], doc[order]
        label = np.arange(len(bits))
        for x, y in _GrayIndex(bits, key).pairs(distance):
            join_labels(label, x, y)
        own = np.flatnonzero(label != np.arange(len(label)))
        return pa.record_batch([pa.array(doc[own]), pa.array(doc[label[own]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            held = [np.concatenate(p) for p in zip(held, new)]
            # The last group may go on in the next batch.
            cut = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0
            if cut:
                yield connect(*(h[:cut] for h in held))
                held = [h[cut:] for h in held]
        yield connect(*held)
    return run


def _blocks(count: int, low: int, high: int) -> list[tuple[int, int]]:
    """``count`` adjacent blocks (shift, width) of the bits from ``low`` to ``high``."""
    edges = [low + (high - low) * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _deal(prints: DataFrame, distance: int) -> DataFrame:
    """Rows (key, fp, doc): each fingerprint once for each block of bits. The groups that are
    too large are dealt out again by blocks of the bits outside their own block."""
    def bits(shift: int, width: int):
        return F.shiftrightunsigned("fp", shift).bitwiseAND(F.lit((1 << width) - 1))

    blocks = _blocks(distance + 1, 0, _BITS)
    keys = F.array(*[F.struct(F.lit(i).alias("block"), bits(*b).alias("value")) for i, b in enumerate(blocks)])
    dealt = prints.select("fp", "doc", F.explode(keys).alias("k")).select("fp", "doc", "k.*")
    large = dealt.groupBy("block", "value").count().where(F.col("count") > GROUP_LIMIT)
    dealt = dealt.join(large, ["block", "value"], "left")
    finer = F.lit(None)
    for i, (shift, width) in enumerate(blocks):
        # Turn the block's own bits to the top and cut the rest into blocks.
        up = (_BITS - shift - width) % _BITS
        turned = (F.shiftleft("fp", up).bitwiseOR(F.shiftrightunsigned("fp", _BITS - up)) if up else F.col("fp"))
        parts = F.array(*[F.xxhash64(F.lit(j), F.shiftrightunsigned(turned, s).bitwiseAND(F.lit((1 << w) - 1)))
                          for j, (s, w) in enumerate(_blocks(distance + 1, 0, _BITS - width))])
        finer = F.when(F.col("block") == i, parts).otherwise(finer)
    parts = F.when(F.col("count").isNull(), F.array(F.lit(0).cast("bigint"))).otherwise(finer)
    return (dealt.withColumn("part", F.explode(parts))
            .select(F.xxhash64("block", "value", "part").alias("key"), "fp", "doc"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """(id, fp, component) of every document: its fingerprint and the smallest id that it
    reaches over fingerprints which differ in at most ``distance`` bits.

    Documents with equal fingerprints are one node of the graph, so copies cost nothing more.
    A null or empty text has fingerprint 0 and is linked like any other. Ids are whole numbers;
    rows without one are left out.
    """
    prints = cut_lineage(fingerprints(docs.where(F.col(id_col).isNotNull()), id_col, text_col, shingle_words))
    nodes = cut_lineage(prints.groupBy("fp").agg(F.min("id").alias("doc")))
    dealt = _deal(nodes, distance).repartition("key").sortWithinPartitions("key")
    component = connected_components(dealt.mapInArrow(_links(distance), "a bigint, b bigint"))
    nodes = nodes.join(component, F.col("doc") == F.col("node"), "left")
    nodes = nodes.select("fp", F.coalesce("component", "doc").alias("component"))
    return prints.join(nodes, "fp").select("id", "fp", "component")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest document id of its near-duplicate group."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return near_duplicates(docs, shingle_words=3, distance=2).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
