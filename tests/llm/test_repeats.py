import hashlib
import random

import pytest

from clickwise.llm import repeats


def brute_force(rows, length):
    """For every byte: is it covered by a string that also starts in an earlier document?"""
    first = {}
    docs = [(i, (t or "").encode()) for i, t in rows]
    for i, b in docs:
        for p in range(len(b) - length + 1):
            s = b[p:p + length]
            first[s] = min(first.get(s, i), i)
    out = {}
    for i, b in docs:
        gone = [False] * len(b)
        for p in range(len(b) - length + 1):
            if first[b[p:p + length]] < i:
                gone[p:p + length] = [True] * length
        spans = sum(g and not h for g, h in zip(gone, [False] + gone))
        out[i] = (len(b), sum(gone), spans, hashlib.sha256(bytes(x for x, g in zip(b, gone) if not g)).hexdigest())
    return out


def run(spark, rows):
    from pyspark.sql import functions as F
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = repeats.remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed"), F.sha2("kept", 256)).collect()
    return {r[0]: tuple(r[1:]) for r in got}


def made_up_rows(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(60)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared = [text(n) for n in (8, 12, 40, 200)]
    rows = [(1, None), (2, ""), (3, "x"), (4, "a" * 49), (5, "a" * 50), (6, "a" * 120), (7, "ab" * 5000)]
    for i in range(8, 90):
        parts = [text(rng.randint(0, 60)) if rng.random() < 0.6 else rng.choice(shared)
                 for _ in range(rng.randint(1, 6))]
        rows.append((i * 7, " ".join(parts)))
    rows += [(10_000 + i, rows[20 + i % 3][1]) for i in range(9)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("shard_bytes", [8 << 20, 6000])
def test_matches_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(repeats, "RANGE_BYTES", shard_bytes)
    rows = made_up_rows(shard_bytes)
    assert run(spark, rows) == brute_force(rows, 50)


def test_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, kept string, lang string")
    out = repeats.remove_repeats(docs)
    assert out.columns == ["doc_id", "lang", "n_bytes", "n_removed", "removed", "kept"]
    assert out.count() == 0


def test_null_ids_and_repeated_ids_do_not_fail(spark):
    passage = "one passage that is longer than fifty bytes and comes again and again"
    docs = spark.createDataFrame([(None, passage), (1, passage), (1, passage), (2, passage)],
                                 "doc_id bigint, text string")
    got = sorted((r.doc_id is not None, r.doc_id, r.n_removed) for r in repeats.remove_repeats(docs).collect())
    assert [g[2] for g in got] == [0] + [len(passage)] * 3
