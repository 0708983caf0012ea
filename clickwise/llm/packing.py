"""Packing documents into training sequences of a fixed number of tokens.

Lengths are whole numbers up to the capacity, so however many documents there are, the packing
is decided on a table of at most ``capacity`` counts. Linear grouping makes it small: documents
that fill an eighth of a sequence or more are sorted by length and cut into groups of equal size,
and each is treated as long as the longest of its group. For these few sizes, column generation
finds the configurations (how many documents of each size share a sequence) that use the fewest
sequences. The real documents then take the places of their groups, and whatever is left, all
short documents included, goes by best fit, longest first, into the sequence with the least room
that still takes it.

The result is a table of slots: a stretch of equal documents, numbered within their length, and
the stretch of sequences that takes them. Tasks look up the slot of each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.llm.bpe import Codec, byte_bpe_vocabulary
from clickwise.session import cut_lineage

# Groups of equal size that the long documents are divided into.
GROUPS = 400
_EXCHANGES = 3000
_SLOT = ["length", "first", "documents", "per_sequence", "sequence", "offset"]


def fullest(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size make the most valuable sequence."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    step = int(sizes.min())
    for low in range(step, capacity + 1, step):
        # A document leaves less room than this stretch begins with, so it can be settled at once.
        room = np.arange(low, min(low + step, capacity + 1))
        before = room[:, None] - sizes
        values = np.where(before >= 0, best[np.maximum(before, 0)] + worth, 0)
        best[room] = np.maximum(values.max(axis=1), 0)
        last[room] = np.where(best[room] > 0, values.argmax(axis=1), -1)
    counts, room = np.zeros(len(sizes)), capacity
    while last[room] >= 0:
        counts[last[room]] += 1
        room -= sizes[last[room]]
    return counts


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(configurations as rows, how often to use each) that hold ``demand`` documents of each size.

    Starts with sequences of one size and exchanges a configuration for a better one while there
    is any. Every state on the way is a valid answer, so the number of exchanges may be limited."""
    held = np.diag((capacity // sizes).astype(float))
    inverse, uses = np.diag(1 / held.diagonal()), demand / held.diagonal()
    for _ in range(_EXCHANGES):
        new = fullest(sizes, inverse.sum(axis=0), capacity)
        change = (inverse * new).sum(axis=1)
        if change.sum() <= 1 + 1e-7:
            break
        gains = change > 1e-7
        out = np.where(gains, np.maximum(uses, 0) / np.where(gains, change, 1), np.inf).argmin()
        held[:, out] = new
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        uses = (inverse * demand).sum(axis=1)
    return held.T, uses


def equal_groups(counts: np.ndarray, shortest: int, groups: int) -> list[list[tuple[int, int]]]:
    """(length, documents) of each group, from the longest documents to the ``shortest`` long ones."""
    size, found, room = max(1, -(-int(counts[shortest:].sum()) // groups)), [], 0
    for length in range(len(counts) - 1, shortest - 1, -1):
        left = int(counts[length])
        while left:
            if not room:
                found.append([])
                room = size
            some = min(left, room)
            found[-1].append((length, some))
            left, room = left - some, room - some
    return found


def plan_sequences(counts: np.ndarray, groups: int = GROUPS) -> pd.DataFrame:
    """Slots for ``counts[n]`` documents of each length n, up to the capacity ``len(counts) - 1``.

    A slot says that documents number ``first`` to ``first + documents - 1`` of a ``length`` go,
    ``per_sequence`` to each, into the sequences from ``sequence`` on, starting at ``offset``."""
    capacity, left, slots = len(counts) - 1, counts.astype(np.int64).copy(), []
    rooms: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    sequences = 0

    def place(length: int, documents: int, per: int, sequence: int, offset: int) -> None:
        slots.append((length, int(counts[length] - left[length]), documents, per, sequence, offset))
        left[length] -= documents

    grouped = equal_groups(counts, max(1, capacity // 8), groups)
    by_size: dict[int, list[tuple[int, int]]] = {}
    for group in grouped:
        by_size.setdefault(group[0][0], []).extend(group)
    if by_size:
        sizes = np.array(list(by_size))
        waiting = [queue[::-1] for queue in by_size.values()]
        demand = np.array([sum(n for _, n in queue) for queue in waiting], float)
        for content, uses in zip(*configurations(sizes, demand, capacity)):
            n = int(uses + 1e-6)
            runs = [(sequences, n, 0)] if n > 0 else []
            sequences += max(n, 0)
            for group in np.repeat(np.arange(len(sizes)), content.astype(int)).tolist():
                filled = []
                for first, n, used in runs:
                    while n and waiting[group]:
                        length, some = waiting[group].pop()
                        take = min(n, some)
                        if some > take:
                            waiting[group].append((length, some - take))
                        place(length, take, 1, first, used)
                        filled.append((first, take, used + length))
                        first, n = first + take, n - take
                    if n:
                        filled.append((first, n, used))
                runs = filled
            for first, n, used in runs:
                rooms[capacity - used].append((first, n))

    for length in range(capacity, 0, -1):
        while left[length]:
            room = next((r for r in range(length, capacity + 1) if rooms[r]), None)
            if room is None:
                new = -(-int(left[length]) // (capacity // length))
                rooms[capacity].append((sequences, new))
                sequences, room = sequences + new, capacity
            (first, n), per = rooms[room].pop(), room // length
            full = min(n, int(left[length]) // per)
            if not full:
                full, per = 1, int(left[length])
            place(length, full * per, per, first, capacity - room)
            rooms[room - per * length].append((first, full))
            if n > full:
                rooms[room].append((first + full, n - full))
    return pd.DataFrame(slots, columns=_SLOT).sort_values(["length", "first"], ignore_index=True)


def _numbered(capacity: int):
    """Number the rows of each length within their task, in their order."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for rows in batches:
            length = rows["_length"].to_numpy()
            if len(length) and not (1 <= length.min() and length.max() <= capacity):
                raise ValueError(f"lengths must lie between 1 and {capacity}")
            nth = rows.groupby("_length").cumcount().to_numpy() + seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            yield rows.assign(_task=task, _nth=nth)
    return run


def pack(pieces: DataFrame, capacity: int, length_col: str = "length", groups: int = GROUPS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each one lies so that sequences of
    ``capacity`` tokens are as few as can be. Offsets leave no gaps.

    Every row is a piece of its own, also where rows are equal. Lengths must lie between 1 and the
    capacity, else the job fails. An empty table gives an empty one. The rows are stored once, so
    that each keeps its number; only counts by length and task are brought together."""
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    keyed = pieces.select(*columns, F.coalesce(F.col(length_col), F.lit(0)).cast("int").alias("_length"))
    schema = T.StructType([*keyed.schema, T.StructField("_task", T.IntegerType()), T.StructField("_nth", T.LongType())])
    keyed = cut_lineage(keyed.mapInPandas(_numbered(capacity), schema))

    parts = keyed.groupBy("_length", "_task").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("_length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    parts = cut_lineage(parts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in parts.groupBy("_length").agg(F.sum("_n")).collect():
        counts[length] = n
    slots = plan_sequences(counts, groups)
    table = {c: slots[c].to_numpy(np.int64) for c in _SLOT}
    keys = (table["length"] << 48) + table["first"]

    @F.pandas_udf("sequence_id bigint, offset int")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy(np.int64) << 48) + number.to_numpy(), "right") - 1
        beyond, per = number.to_numpy() - table["first"][at], table["per_sequence"][at]
        return pd.DataFrame({"sequence_id": table["sequence"][at] + beyond // per,
                             "offset": table["offset"][at] + beyond % per * length})
    joined = keyed.join(parts.drop("_n"), ["_length", "_task"])
    return joined.withColumn("_at", placed("_length", F.col("_nth") + F.col("_before"))).select(*columns, "_at.*")


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, token_bytes): each document's tokens followed by ``end_id``, cut
    into pieces of ``capacity`` tokens of which the first may be shorter.

    ``token_bytes`` holds the ids as little-endian unsigned 32-bit numbers. A null text is an empty
    one, which leaves the end token alone. Every row is a document, also where ids are missing or repeat."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                rows = []
                for row, text in enumerate(some.column(1).to_pylist()):
                    raw = codec.encode_array(text or "").astype("<u4").tobytes() + end_id.to_bytes(4, "little")
                    tokens = len(raw) // 4
                    start, stop = 0, (tokens - 1) % capacity + 1
                    for piece in range(-(-tokens // capacity)):
                        rows.append((row, piece, start, stop - start, raw[4 * start:4 * stop]))
                        start, stop = stop, stop + capacity
                row, *others = zip(*rows)
                types = (pa.int32(), pa.int64(), pa.int32(), pa.binary())
                yield pa.record_batch([some.column(0).take(pa.array(row)), *map(pa.array, others, types)],
                                      ["id", "piece", "start", "length", "token_bytes"])
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"id {id_type}, piece int, start bigint, length int, token_bytes binary")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, length, token_bytes): the sequences that ``pack`` made of ``token_pieces``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "token_bytes")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda all_, p: F.concat(all_, p["token_bytes"]))
    return placed.groupBy("sequence_id").agg(F.sum("length").cast("int").alias("length"), joined.alias("token_bytes"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: where each piece of a document lies."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    pieces = token_pieces(docs, byte_bpe_vocabulary(), capacity=1024, end_id=2)
    light = pieces.select(F.col("id").alias("doc_id"), "piece", "start", F.col("length").cast("bigint").alias("length"),
                          F.crc32("token_bytes").alias("ids_crc32"))
    return pack(light, 1024).withColumn("offset", F.col("offset").cast("bigint"))
