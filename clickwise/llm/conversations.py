"""Repairing the structure of conversations with the fewest edits.

A sound conversation is empty, or has an optional system turn and then user and assistant turns
in pairs. Turns may be kept, given another role, deleted or inserted, each at a cost. Where a
conversation stands is one of four states (nothing yet, after the system, a user or an assistant
turn), so the cheapest way through any stretch of it is a table of four costs.

Hirschberg's divide and conquer finds the edits in linear space: costs carried forward from the
start and backward from the end meet in the middle, the best state there splits the conversation
in two, and each half is settled alike. Among equally cheap ways the one with the least audit (the
initials of its edits) wins; the order of the audits is carried along with the costs. The same
meeting of costs joins blocks of long conversations, so no task holds all turns of one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.session import cut_lineage

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLOCK_BITS = 15
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_END = 12
_NEVER = 1 << 50
_SPACE = r"[\x20\x09-\x0D]"


def _moves(code: int) -> list[tuple[int, int, int, str, str]]:
    """(state before, state after, cost, edits, turns) of each way to treat a turn.

    A turn's code is 3 times its role (system, user, assistant, other) plus its fault (none,
    truncated, must go). Turns are written u and a if inserted, T if kept, U and A if given a new role."""
    if code == _END:
        return [(_NOTHING, 0, 0, "", ""), (_ASSISTANT, 0, 0, "", ""), (_USER, 0, INSERT, "I", "a"),
                (_SYSTEM, 0, 2 * INSERT, "II", "ua")]
    role, fault = divmod(code, 3)
    ways = [(state, state, DELETE, "D", "") for state in range(4)]
    if fault == 2:
        return ways
    more = TRUNCATED * fault
    if role == 0:
        ways.append((_NOTHING, _SYSTEM, more, "K", "T"))
    for to, own, relabelled, missing in ((_USER, 1, "U", "a"), (_ASSISTANT, 2, "A", "u")):
        cost, edit, turn = (more, "K", "T") if role == own else (more + RELABEL, "R", relabelled)
        for state in range(4):
            if (state == _USER) == (to == _ASSISTANT):
                ways.append((state, to, cost, edit, turn))
            else:
                ways.append((state, to, cost + INSERT, "I" + edit, missing + turn))
    return ways


_MOVES = [_moves(code) for code in range(_END + 1)]


def _ordered(ways: list[tuple | None]) -> tuple[list[int], list[int]]:
    """Cost of each state, and the order of their audits, from (cost, order before, edits)."""
    audits = sorted(w[1:] for w in ways if w)
    return [w[0] if w else _NEVER for w in ways], [audits.index(w[1:]) if w else 0 for w in ways]


def forward(codes: bytes, costs: list[int], order: list[int]) -> tuple[list[int], list[int]]:
    """Least cost of each state after the turns, and the order of the audits that reach them.

    Two different audits never begin alike up to the end of one, so a step can't change their order."""
    for code in codes:
        best: list[tuple | None] = [None] * 4
        for state, to, cost, edits, _ in _MOVES[code]:
            if costs[state] < _NEVER:
                way = (costs[state] + cost, order[state], edits)
                if best[to] is None or way < best[to]:
                    best[to] = way
        costs, order = _ordered(best)
    return costs, order


def backward(codes: bytes, costs: list[int]) -> list[int]:
    """Least cost from each state before the turns on, given those after them."""
    for code in reversed(codes):
        before = [_NEVER] * 4
        for state, to, cost, _, _ in _MOVES[code]:
            before[state] = min(before[state], cost + costs[to])
        costs = before
    return costs


def _only(state: int) -> list[int]:
    return [0 if s == state else _NEVER for s in range(4)]


def _crossing(before: list[int], order: list[int], after: list[int]) -> int:
    return min(range(4), key=lambda s: (before[s] + after[s], order[s]))


def _path(codes: bytes, entry: int, exit_: int) -> list[tuple[int, str, str]]:
    if len(codes) == 1:
        return [min(way[2:] for way in _MOVES[codes[0]] if way[:2] == (entry, exit_))]
    half = len(codes) // 2
    left, right = codes[:half], codes[half:]
    state = _crossing(*forward(left, _only(entry), [0] * 4), backward(right, _only(exit_)))
    return _path(left, entry, state) + _path(right, state, exit_)


@lru_cache(maxsize=20_000)
def _short_edits(codes: bytes, entry: int, exit_: int) -> tuple[int, str, list[str]]:
    steps = _path(codes, entry, exit_)
    return sum(s[0] for s in steps), "".join(s[1] for s in steps), [s[2] for s in steps]


def best_edits(codes: bytes, entry: int = 0, exit_: int = 0) -> tuple[int, str, list[str]]:
    """(cost, audit, turns that each code gives) of the best way from one state to another."""
    return (_short_edits if len(codes) < 64 else _short_edits.__wrapped__)(codes, entry, exit_)


def _block_table(codes: pd.Series, last: pd.Series) -> pd.Series:
    """For each state before a block the four costs after it, then the order of their audits."""
    def table(block: bytes, end: bool) -> list[int]:
        block = np.asarray(block, np.uint8).tobytes() + bytes([_END] * bool(end))
        return [x for state in range(4) for part in forward(block, _only(state), [0] * 4) for x in part]
    return pd.Series([table(*row) for row in zip(codes, last)])


def _join_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
    """States in which one conversation enters and leaves each of its blocks."""
    blocks = blocks.sort_values("_block", ignore_index=True)
    tables = [[(t[8 * s:8 * s + 4], t[8 * s + 4:8 * s + 8]) for s in range(4)] for t in blocks["_table"].tolist()]
    after = [_only(0)]
    for table in reversed(tables[1:]):
        after.append([min(c + a for c, a in zip(costs, after[-1])) for costs, _ in table])
    costs, order, states = _only(0), [0] * 4, [0]
    for table, later in zip(tables[:-1], reversed(after)):
        best = [min(((costs[s] + table[s][0][to], order[s], int(table[s][1][to])) for s in range(4)
                     if costs[s] + table[s][0][to] < _NEVER), default=None) for to in range(4)]
        costs, order = _ordered(best)
        states.append(_crossing(costs, order, later))
    roles = blocks["_last_role"].shift(fill_value=-1).astype("int32")
    return blocks[["_first", "_block"]].assign(_entry=states, _exit=[*states[1:], 0], _before=roles)


def _edits(codes: pd.Series, last: pd.Series, entry: pd.Series, exit_: pd.Series, before: pd.Series) -> pd.DataFrame:
    rows = []
    for block, end, enter, leave, role in zip(codes, last, entry, exit_, before):
        block = np.asarray(block, np.uint8).tobytes()
        cost, audit, turns = best_edits(block + bytes([_END] * bool(end)), int(enter), int(leave))
        roles = [*([role] if role >= 0 else []), *(code // 3 for code in block)]
        illegal = sum((a, b) not in ((0, 1), (1, 2), (2, 1)) for a, b in zip(roles, roles[1:]))
        rows.append((turns, audit, cost, illegal))
    return pd.DataFrame(rows, columns=["turns", "audit", "cost", "illegal"])


def _fault(text: Column, repeated: Column) -> Column:
    ended = text.rlike(rf"[.!?]{_SPACE}*\z")
    return (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(repeated, "duplicate")
            .when(~ended, "truncated"))


class Repair:
    """The cheapest repair of every conversation in a table of turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. Turns are taken in
    the order of ``turn``, missing ones first; those with the same number by role, then text. A missing role or
    text is one space, and turns without a conversation id form one conversation. Roles count by their first
    letter; with another than s, u or a, a turn can't keep its role. A turn without any letter is blank, one
    whose role and text came before is a duplicate (both must go), and one that doesn't end in a full stop,
    question or exclamation mark is truncated. An empty table has no conversations."""

    def __init__(self, turns: DataFrame):
        space = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
        self._texts = turns.select("conv_id", "turn", space("role").alias("role"), space("text").alias("text"))
        self._texts = self._texts.withColumn("_digest", F.md5(F.col("text").cast("binary")))
        text = F.col("text")
        light = self._texts.select("conv_id", "turn", "role", F.substring(text, 1, 32).alias("_head"), "_digest",
                                   _fault(text, F.lit(False)).alias("_fault"), F.monotonically_increasing_id().alias("_copy"))
        order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "_head", "_digest", "_copy"]
        placed = cut_lineage(light.repartitionByRange(*order).sortWithinPartitions(*order)
                             .select("conv_id", "turn", "role", "_digest", "_fault", F.monotonically_increasing_id().alias("_place")))

        first = placed.groupBy("conv_id", "role", "_digest").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
        first = first.where("_n > 1").withColumnsRenamed({"conv_id": "_conv", "role": "_role", "_digest": "_text"})
        same = (F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role"))
                & (F.col("_digest") == F.col("_text")))
        repeated = (F.col("_place") > F.col("_first")) & ~F.col("_fault").eqNullSafe("blank")
        initial = F.substring("role", 1, 1)
        role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
        fault = F.when(repeated, "duplicate").otherwise(F.col("_fault"))
        self.faults = placed.join(first, same, "left").select(
            "conv_id", "turn", "role", "_digest", "_place", fault.alias("fault"), role.alias("_initial"))

        code = F.col("_initial") * 3 + F.when(F.col("fault").isin("blank", "duplicate"), 2).when(
            F.col("fault") == "truncated", 1).otherwise(0)
        rows = F.sort_array(F.collect_list(F.struct("_place", code.alias("code"), "role", "_digest")))
        count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
        blocks = (self.faults.groupBy("conv_id", F.shiftright("_place", BLOCK_BITS).alias("_block"))
                  .agg(rows.alias("_rows"), count("blank"), count("duplicate"), count("truncated")))
        blocks = cut_lineage(blocks.withColumn("_codes", F.transform("_rows", lambda r: r["code"])))

        # Conversations that lie in several blocks: at most one begins in a block and goes on.
        spans = blocks.groupBy("conv_id").agg(F.min("_block").alias("_first"), F.max("_block").alias("_last"))
        spans = spans.where("_first < _last").withColumnRenamed("conv_id", "_conv")
        table = F.pandas_udf(_block_table, "array<bigint>")
        several = blocks.join(spans, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
            "_first", "_block", table("_codes", F.col("_block") == F.col("_last")).alias("_table"),
            F.floor(F.element_at("_codes", -1) / 3).cast("int").alias("_last_role"), "_last", "_conv")
        states = several.groupBy("_conv").applyInPandas(
            lambda rows: _join_blocks(rows).assign(_last=rows["_last"].iloc[0], _conv=rows["_conv"].iloc[0]),
            f"_first bigint, _block bigint, _entry int, _exit int, _before int, _last bigint, "
            f"_conv {turns.schema['conv_id'].dataType.simpleString()}")
        states = cut_lineage(states).withColumnRenamed("_block", "_at")
        joined = blocks.join(states, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_block") == F.col("_at")), "left")
        last = F.coalesce(F.col("_block") == F.col("_last"), F.lit(True))
        edits = F.pandas_udf(_edits, "turns array<string>, audit string, cost bigint, illegal bigint")
        edits = edits("_codes", last, *[F.coalesce(c, F.lit(d)) for c, d in (("_entry", 0), ("_exit", 0), ("_before", -1))])
        self._blocks = cut_lineage(joined.withColumn("_edits", edits).select(
            "conv_id", "_block", "_rows", "blank", "duplicate", "truncated", "_edits.*"))

    def report(self) -> DataFrame:
        """Per conversation: missing turn numbers, faults by kind, neighbours out of order, and the cost and
        the audit of the repair."""
        turns = self.faults.groupBy("conv_id").agg(F.coalesce(
            F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"))
        parts = F.sort_array(F.collect_list(F.struct("_block", "audit")))
        total = lambda c: F.sum(c).cast("bigint").alias(c)
        edits = self._blocks.groupBy(F.col("conv_id").alias("_conv")).agg(
            *map(total, ("blank", "duplicate", "truncated", "illegal", "cost")),
            F.array_join(F.transform(parts, lambda p: p["audit"]), "").alias("audit"))
        return turns.join(edits, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")

    def turns(self) -> DataFrame:
        """(conv_id, place, part, role, text): the repaired conversations. ``place`` and ``part`` give the order;
        inserted turns have an empty text."""
        rows = self._blocks.select("conv_id", F.inline(F.arrays_zip(
            F.concat("_rows", F.array(F.lit(None))).alias("row"), F.col("turns").alias("to"))),
            F.element_at("_rows", -1)["_place"].alias("_end"))
        rows = rows.where("to != ''").select(
            "conv_id", F.coalesce("row._place", "_end").alias("place"), F.col("row").isNull().alias("_tail"),
            F.col("row.role").alias("role"), F.col("row._digest").alias("_digest"), "to")
        # A role and a text are kept at most once in a conversation, so one copy of each will do.
        texts = self._texts.groupBy(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"),
                                    F.col("_digest").alias("_text")).agg(F.any_value("text").alias("text"))
        whole = rows.join(texts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role"))
                          & (F.col("_digest") == F.col("_text")), "left")
        kind = F.col("kind")
        role = F.when(kind.isin("u", "U"), "user").when(kind.isin("a", "A"), "assistant").otherwise(F.col("role"))
        return (whole.select("conv_id", "place", "_tail", "role", "text", F.posexplode(F.split("to", "")).alias("part", "kind"))
                .where("kind != ''")
                .select("conv_id", "place", (F.col("part") + F.when(F.col("_tail"), 10).otherwise(0)).alias("part"),
                        role.alias("role"), F.when(kind.isin("u", "a"), "").otherwise(F.col("text")).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): SHA-256 of each conversation's ``role:text`` lines, joined by line feeds.

    The digest takes a conversation in its order, so its turns pass through one task, but only one
    batch of them is in memory."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if sha is None or conv != current:
                    if sha:
                        done.append((current, sha.hexdigest()))
                    current, sha = conv, hashlib.sha256(line.encode())
                else:
                    sha.update(b"\n" + line.encode())
            yield _digest_rows(done, batch.schema[0].type)
            kind = batch.schema[0].type
        if sha:
            yield _digest_rows([(current, sha.hexdigest())], kind)
    lines = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return lines.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line")).mapInArrow(
        run, f"conv_id {id_type}, repaired_sha256 string")


def _digest_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())],
                           ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report on each of ``conversations`` (one column, ``conv_id``) with a digest of its repaired turns;
    one without turns has nothing to repair."""
    repair = Repair(turns)
    report = repair.report().withColumnRenamed("conv_id", "_conv")
    digests = conversation_digests(repair.turns()).withColumnRenamed("conv_id", "_other")
    same = lambda c: F.col("conv_id").eqNullSafe(F.col(c))
    joined = conversations.distinct().join(report, same("_conv"), "left").join(digests, same("_other"), "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return joined.select("conv_id", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in numbers],
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
