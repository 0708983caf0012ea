"""Removal of passages that an earlier document already contains, by prefix-free parsing.

Every byte covered by a string of ``length`` bytes that also starts in a document with a
smaller id is removed. Comparing all such strings of a corpus would move many times its size,
so the corpus is parsed first:

1. A rolling hash cuts each text into phrases at content-defined triggers. A phrase is
   extended by ``length - 1`` bytes, so every string that starts in it also ends in it. The
   distinct phrases form the dictionary; the text of a repeated phrase is settled here, as all
   of its strings occur in the document that has the phrase first.
2. Each string of ``length`` bytes in the dictionary has a window minimum of the rolling hash,
   at the same place wherever it occurs. Strings whose minimum no other document has are unique.
3. The dictionary suffixes that are left are ordered by the fingerprint of their first
   ``length`` bytes, which brings equal strings of all phrases together and shows the first
   document of each.

The documents are split into shards by ranges of their id, so a shard's number tells which
document is the earlier one and messages hold nothing but sorted fingerprints. A shard sends
each fingerprint once, however often it repeats, so a very common passage loads no task.
Fingerprints have 64 bits.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from clickwise.llm.shards import shard_edges, shard_of, text_bytes
from clickwise.llm.texts import (
    byte_view, distinct_runs, gram_hashes, prefix_sums, slices, span_hashes, window_minima,
)

SHARD_BYTES = 4 << 20
RANGE_BYTES = 12 << 20
_SEED_GRAM = 24
_PHRASE_BYTES = 64

_MESSAGES = "slot int, step int, part int, shard int, payload binary"


class _Shard:
    """One shard's documents in id order, and the answers it got so far."""

    def __init__(self, table: pa.Table, id_col: str, text_col: str, length: int):
        self.table = table.take(pc.sort_indices(table, [(id_col, "ascending")], null_placement="at_start"))
        ids = pc.rank(self.table[id_col].combine_chunks(), null_placement="at_start", tiebreaker="min").to_numpy()
        self.data, self.offsets = byte_view(self.table[text_col])
        self.length = length
        # Rows with the same id count as one document.
        self.rank = np.cumsum(np.concatenate(([0], ids[1:] != ids[:-1]))) if len(ids) else np.empty(0, int)

    def blocks(self):
        """Per slice of rows: its bytes, row offsets, hash sums, rolling hashes and phrase starts."""
        for a, b in slices(self.offsets):
            data = self.data[self.offsets[a]:self.offsets[b]]
            if not len(data):
                continue
            starts = self.offsets[a:b + 1] - self.offsets[a]
            sums = prefix_sums(data)
            grams = gram_hashes(sums, _SEED_GRAM)
            cuts = np.flatnonzero((grams >> np.uint64(20)) % np.uint64(_PHRASE_BYTES) == 0)
            phrases = distinct_runs(np.sort(np.concatenate((starts[:-1], cuts))))
            yield a, data, starts, sums, grams, phrases[phrases < len(data)]

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        hashes, ranks = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for a, data, starts, sums, _, phrases in self.blocks():
            row = np.searchsorted(starts, phrases, "right") - 1
            ends = np.minimum(np.append(phrases[1:], len(data)) + self.length - 1, starts[row + 1])
            hashes.append(span_hashes(sums, phrases, ends))
            ranks.append(self.rank[a + row])
        return np.concatenate(hashes), np.concatenate(ranks)

    def windows(self, fresh: np.ndarray):
        """Per slice: the strings of phrases that are new here, and all others.

        Yields the slice, a mask over string starts that are whole strings of one document,
        and a mask of those in new phrases."""
        done = 0
        for a, data, starts, sums, grams, phrases in self.blocks():
            new = fresh[done:done + len(phrases)]
            done += len(phrases)
            n = len(data) - self.length + 1
            if n <= 0:
                continue
            row_ends = np.zeros(n + self.length + 1, np.int32)
            np.add.at(row_ends, starts[:-1], 1)
            np.add.at(row_ends, np.maximum(starts[1:] - self.length + 1, starts[:-1]), -1)
            whole = np.cumsum(row_ends)[:n] > 0
            in_new = np.repeat(new, np.diff(np.append(phrases, len(data))))[:n]
            yield a, data, starts, sums, grams, whole, whole & in_new

    def minima(self, fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes, ranks = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for a, _, starts, _, grams, _, new in self.windows(fresh):
            at = distinct_runs(window_minima(grams, self.length - _SEED_GRAM + 1)[new])
            hashes.append(grams[at])
            ranks.append(self.rank[a + np.searchsorted(starts, at, "right") - 1])
        return np.concatenate(hashes), np.concatenate(ranks)

    def candidates(self, fresh: np.ndarray, shared: np.ndarray):
        """Per slice: starts of the strings whose window minimum occurs in several documents."""
        done, width = 0, self.length - _SEED_GRAM + 1
        for a, data, starts, sums, grams, whole, new in self.windows(fresh):
            at = window_minima(grams, width)[new]
            run = np.cumsum(np.diff(at, prepend=at[:1]) != 0)
            left = np.flatnonzero(new)[shared[done + run]]
            done += int(run[-1]) + 1 if len(run) else 0
            yield a, data, starts, sums, whole & ~new, left

    def suffixes(self, fresh: np.ndarray, shared: np.ndarray):
        """Hashes, document ranks and starts of the strings that are left to compare, and the
        starts of all strings that repeated phrases settle."""
        hashes, ranks, at, settled = [np.empty(0, np.uint64)], *([np.empty(0, np.int64)] for _ in range(3))
        for a, _, starts, sums, done, left in self.candidates(fresh, shared):
            hashes.append(span_hashes(sums, left, left + self.length))
            ranks.append(self.rank[a + np.searchsorted(starts, left, "right") - 1])
            at.append(self.offsets[a] + left)
            settled.append(self.offsets[a] + np.flatnonzero(done))
        return tuple(map(np.concatenate, (hashes, ranks, at, settled)))


def _compare(hashes: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct hashes, each item's place among them, and whether an earlier document of
    the shard has it. Items come in document order."""
    distinct = distinct_runs(np.sort(hashes))
    place = np.searchsorted(distinct, hashes)
    first = np.empty(len(distinct), np.int64)
    first[place[::-1]] = ranks[::-1]
    return distinct, place, first[place] != ranks


def _bounds(distinct: np.ndarray, ranges: int) -> np.ndarray:
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
    return np.concatenate(([0], np.searchsorted(distinct, edges), [len(distinct)]))


class _Flags:
    """What a shard knows so far: answers to its last fingerprints, and the settled bits of
    earlier steps, one for each item in text order."""

    def __init__(self, table: pa.Table):
        self.rows = list(zip(table["step"].to_pylist(), table["part"].to_pylist(), table["payload"]))

    def settled(self, step: int) -> np.ndarray:
        bits = [np.frombuffer(p.as_buffer(), np.uint8) for s, part, p in self.rows if s == step and part < 0]
        return np.unpackbits(bits[0]).view(bool) if bits else np.empty(0, bool)

    def answers(self, step: int, distinct: np.ndarray, ranges: int) -> np.ndarray:
        """The answer bits to one step's fingerprints, in their sorted order."""
        cuts, out = _bounds(distinct, ranges), np.zeros(len(distinct), bool)
        for s, part, p in self.rows:
            if s == step and part >= 0:
                a, b = cuts[part], cuts[part + 1]
                out[a:b] = np.unpackbits(np.frombuffer(p.as_buffer(), np.uint8), count=b - a)
        return out


def _send(step: int, id_col: str, text_col: str, length: int, ranges: int):
    """A shard's fingerprints of this step, cut into ranges, and the bits settled before."""
    def run(key, table, answers=None):
        number, shard, known = key[0].as_py(), _Shard(table, id_col, text_col, length), []
        if step == 1:
            hashes, _ = shard.phrases()
        else:
            flags = _Flags(answers)
            if step == 2:
                distinct, place, again = _compare(*shard.phrases())
                known = [~(flags.answers(1, distinct, ranges)[place] | again)]
                hashes, _ = shard.minima(*known)
            else:
                fresh = flags.settled(1)
                hashes, ranks = shard.minima(fresh)
                distinct, place, again = _compare(hashes, ranks)
                several = flags.answers(2, distinct, ranges)
                several[place[again]] = True
                known = [fresh, several[place]]
                hashes = shard.suffixes(*known)[0]
        distinct = distinct_runs(np.sort(hashes))
        cuts = _bounds(distinct, ranges)
        rows = [(r, step, r, number, distinct[cuts[r]:cuts[r + 1]].tobytes())
                for r in range(ranges) if cuts[r] < cuts[r + 1]]
        rows += [(number % ranges, i, -1, number, np.packbits(bits).tobytes()) for i, bits in enumerate(known, 1)]
        return pa.table([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else [[]] * 5, (pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.binary()))],
            names=["slot", "step", "part", "shard", "payload"])

    return (lambda key, table: run(key, table)) if step == 1 else run


def _answer(step: int):
    """For each fingerprint of a range: does an earlier shard have it (steps 1 and 3), or does
    any other shard (step 2)? Settled bits pass through."""
    def run(messages: pa.Table) -> pa.Table:
        messages = messages.sort_by("shard")
        steps = np.where(messages["part"].to_numpy() < 0, 0, messages["step"].to_numpy())
        payloads = [np.frombuffer(b.as_buffer(), np.uint64 if s == step else np.uint8)
                    for s, b in zip(steps, messages["payload"])]
        own = np.sort(np.concatenate([np.empty(0, np.uint64)] + [p for s, p in zip(steps, payloads) if s == step]))
        common = distinct_runs(own[1:][own[1:] == own[:-1]])
        seen, out = np.zeros(len(common) + 1, bool), []
        for s, p in zip(steps, payloads):
            if s == step and len(common):
                at = np.searchsorted(common, p)
                hit = common[np.minimum(at, len(common) - 1)] == p
                at = np.where(hit, at, len(common))
                bits = hit if step == 2 else seen[at]
                seen[at[hit]] = True
                p = np.packbits(bits)
            elif s == step:
                p = np.zeros((len(p) + 7) // 8, np.uint8)
            out.append(p.tobytes())
        return messages.set_column(4, "payload", pa.array(out, pa.binary()))
    return run


def _cut(id_col: str, text_col: str, length: int, ranges: int, schema: pa.Schema, whole_characters: bool):
    def run(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        shard = _Shard(table, id_col, text_col, length)
        flags = _Flags(answers)
        fresh, shared = flags.settled(1), flags.settled(2)
        hashes, ranks, at, settled = shard.suffixes(fresh, shared)
        distinct, place, again = _compare(hashes, ranks)
        earlier = flags.answers(3, distinct, ranges)[place] | again
        gone = np.zeros(len(shard.data) + 1, np.int32)
        for starts in (settled, at[earlier]):
            gone[starts] += 1
            gone[starts + length] -= 1
        gone = np.cumsum(gone[:-1], dtype=np.int32) > 0
        kept, removed, spans = [], [], []
        for a, b in zip(shard.offsets[:-1], shard.offsets[1:]):
            mask = gone[a:b]
            left = shard.data[a:b][~mask].tobytes()
            kept.append(left.decode("utf-8", "ignore").encode() if whole_characters else left)
            edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])))).tolist()
            spans.append([{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2])])
            removed.append(int(mask.sum()))
        more = {"n_bytes": np.diff(shard.offsets), "n_removed": removed, "removed": spans, "kept": kept}
        out = shard.table.drop_columns([text_col, "_shard"])
        for name, values in more.items():
            out = out.append_column(name, pa.array(values, schema.field(name).type))
        return out.cast(schema)
    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 50, whole_characters: bool = False) -> DataFrame:
    """Documents without the passages that documents with a smaller id contain.

    Returns all columns but the text, plus ``n_bytes`` (UTF-8 length), ``n_removed``,
    ``removed`` (maximal removed runs as byte offsets, end exclusive) and ``kept`` (the
    remaining bytes). Repeats within one document stay. A null text is an empty one; a null
    id sorts before all others; rows that share an id count as one document and keep what
    they share. A run may end within a character; ``whole_characters`` drops the rest of it from
    ``kept``, so that it stays valid text. Strings are judged on the texts as given, not on what is left of them.
    """
    if length < _SEED_GRAM:
        raise ValueError(f"length must be at least {_SEED_GRAM}")
    clash = {"n_bytes", "n_removed", "removed", "kept", "_shard"} & set(docs.columns)
    docs = docs.drop(*clash)
    size = text_bytes(docs, text_col)
    ranges = max(1, math.ceil(size * 8 / 16 / RANGE_BYTES))
    edges = shard_edges(docs, id_col, size, SHARD_BYTES)
    sharded = docs.withColumn("_shard", shard_of(edges, F.col(id_col)))
    by_shard = sharded.groupBy("_shard")
    args = (id_col, text_col, length, ranges)
    flags = by_shard.applyInArrow(_send(1, *args), _MESSAGES)
    for step in (1, 2, 3):
        flags = flags.groupBy("slot").applyInArrow(_answer(step), _MESSAGES)
        if step < 3:
            flags = by_shard.cogroup(flags.groupBy("shard")).applyInArrow(_send(step + 1, *args), _MESSAGES)
    more = T.StructType.fromDDL("n_bytes bigint, n_removed bigint, "
                                "removed array<struct<start: bigint, end: bigint>>, kept binary")
    out = T.StructType([f for f in docs.schema if f.name != text_col] + more.fields)
    return by_shard.cogroup(flags.groupBy("shard")).applyInArrow(_cut(*args, to_arrow_schema(out), whole_characters), out)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its size, how much of it earlier documents already contain as passages of
    50 bytes or more, and a digest of what remains."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
