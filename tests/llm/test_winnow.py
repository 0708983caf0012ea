import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from clickwise.llm import winnow
from clickwise.llm.texts import prefix_sums, span_hashes


def plain(text):
    """Positions kept by the definition, window by window."""
    b = np.frombuffer(text.encode(), np.uint8)
    if not len(b):
        return []
    sums, g, w = prefix_sums(b), winnow.GRAM, winnow.WINDOW
    n = max(1, len(b) - g + 1)
    h = span_hashes(sums, np.arange(n), np.minimum(np.arange(n) + g, len(b))).tolist()
    kept = set()
    for p in range(max(1, n - w + 1)):
        some = h[p:p + w]
        kept.add(p + max(i for i, x in enumerate(some) if x == min(some)))
    return sorted(kept)


def made_up_texts(seed, n):
    rng = random.Random(seed)
    return [" ".join(rng.choices(["ab", "é", "long-word", "x" * 40, "zz"], k=rng.choice([0, 1, 3, 9, 400])))
            for _ in range(n)]


def test_keeps_the_minimum_of_each_window():
    texts = ["", "a", "a" * 12, "a" * 500, *made_up_texts(1, 60), "w " * 90_000]
    rows, at, hashes = winnow.winnow(pa.array([*texts, None]))
    for i, t in enumerate(texts):
        assert at[rows == i].tolist() == plain(t)


@pytest.mark.parametrize("shard_bytes", [4 << 20, 2000])
def test_edits_and_next_documents(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(winnow, "SHARD_BYTES", shard_bytes)
    rows = [(i * 3, t) for i, t in enumerate(made_up_texts(2, 80))] + [(999, None), (1000, "same"), (1001, "same")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.id: r for r in winnow.compare_with_next(docs).collect()}
    ordered = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(got) == len(rows)
    for (i, t), (j, after) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(t) // 2
        edited = t[:len(t) - half] + after[:half]
        assert got[i].n_chars == len(t)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        cut = lambda f: {f[a:a + 8] for a in range(0, len(f), 8)}
        for near, other in ((got[i].near_edited, got[i].edited_fingerprint), (got[i].near_next, got[j].fingerprint)):
            x, y = cut(got[i].fingerprint), cut(other)
            assert near == (len(x & y) / len(x | y) if x | y else 1.0)


def test_repeated_ids_at_the_edge_of_a_shard(spark, monkeypatch):
    texts = made_up_texts(4, 60)
    docs = spark.createDataFrame([(i // 3, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = []
    for shard_bytes in (4 << 20, 1500):
        monkeypatch.setattr(winnow, "SHARD_BYTES", shard_bytes)
        found.append(sorted(map(tuple, winnow.compare_with_next(docs).collect())))
    assert found[0] == found[1]


def test_shared_passages_share_a_fingerprint_where_they_lie(spark):
    passage = "a passage of thirty-five bytes here"
    assert len(passage) == winnow.GRAM + winnow.WINDOW - 1
    docs = spark.createDataFrame([(1, f"first {passage} text"), (2, f"{passage}!"), (3, None), (4, "")],
                                 "doc_id bigint, text string")
    kept = winnow.keep_fingerprints(docs).collect()
    one, two = ({r.hash: r.position for r in kept if r.id == i} for i in (1, 2))
    assert {r.id for r in kept} == {1, 2} and any(one[h] - two[h] == len("first ") for h in one.keys() & two.keys())


def test_empty_table(spark):
    assert winnow.compare_with_next(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
