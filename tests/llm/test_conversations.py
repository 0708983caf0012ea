import hashlib
import heapq
import itertools
import random

import pytest

from clickwise.llm import conversations


def cheapest(turns):
    """(cost, audit, role and text of the turns left) by trying edits in the order of cost, then audit.

    ``turns`` are (role, text, fault). Roles left must read as an optional s and pairs of ua."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, left = heapq.heappop(heap)
        if at == len(turns) and (roles == "" or roles[-1] == "a"):
            return cost, audit, left
        state = (at, roles[-1:])
        if state in seen:
            continue
        seen.add(state)

        def go(more, edit, step, role, text):
            wanted = {"": "su", "s": "u", "u": "a", "a": "u"}[roles[-1:]]
            if role[:1] and role[0] in wanted:
                heapq.heappush(heap, (cost + more, audit + edit, at + step, roles + role[0], left + ((role, text),)))
        for role in ("user", "assistant"):
            go(5, "I", 0, role, "")
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles, left))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                go(extra, "K", 1, role, text)
                for other in ("user", "assistant"):
                    go(extra + 1, "R", 1, other, text)


def faults(rows):
    """Rows (turn, role, text) in order, with the first fault of each."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    out, seen = [], set()
    for _, role, text in rows:
        letters = text.strip(" \t\n\r\x0b\x0c")
        fault = ("blank" if not letters else "duplicate" if (role, text) in seen
                 else "truncated" if letters[-1] not in ".!?" else None)
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def expected(rows):
    marked = faults(rows)
    cost, audit, left = cheapest(marked)
    numbers = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] for r, _, _ in marked]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[sum(f == kind for _, _, f in marked) for kind in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest())


def made_up_conversations():
    """Made-up turns with every kind of fault, repeated and missing numbers, and roles that don't exist."""
    rng = random.Random(8)
    rows = []
    for conv in [None, *range(120)]:
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            text = rng.choice(["Yes.", "No!", "Why?\n", "cut off", "", " \t", None, f"Answer {turn}.", f"part {turn}"])
            rows.append((conv, rng.choice([turn, turn, turn, turn + 1, None]), role, text))
    return rows + [(500, i, "user" if i % 2 else "assistant", f"Line {i}" + "." * (i % 7 > 0)) for i in range(300)] \
        + [(501, 1, "user", "Same.")] * 200


@pytest.mark.parametrize("block_bits", [15, 3])
def test_repairs_equal_trying_all_edits(spark, monkeypatch, block_bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", block_bits)
    rows = made_up_conversations()
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id int, turn bigint, role string, text string, place string, audit int")
    ids = spark.createDataFrame([(c,) for c in {r[0] for r in rows} | {777}], "conv_id int")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(turns, ids).collect()}
    by_conv = {}
    for conv, *turn in rows:
        by_conv.setdefault(conv, []).append(tuple(turn))
    assert got.pop(777) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {conv: expected(turns) for conv, turns in by_conv.items()}


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id int, turn bigint, role string, text string")
    assert conversations.repair_report(none, none.select("conv_id")).collect() == []


def test_a_very_long_conversation_in_linear_space():
    codes = bytes(random.Random(2).choice([3, 6, 4, 7, 9, 5, 0]) for _ in range(20_000)) + b"\x0c"
    cost, audit, turns = conversations.best_edits(codes)
    assert cost == conversations.backward(codes, [0, 1 << 50, 1 << 50, 1 << 50])[0]
    roles = "".join({3: "u", 6: "a", 0: "s"}.get(code - code % 3, "?") if c == "T" else c.lower()
                    for code, turn in zip(codes, turns) for c in turn)
    assert roles.lstrip("s").replace("ua", "") == "" and len(audit) >= 20_000
