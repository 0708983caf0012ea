import random

import numpy as np
import pytest
import xxhash

from clickwise.llm import simhash


def plain_fingerprint(text, words=3):
    w = [x for x in (text or "").encode().lower().replace(b"\x0b", b" ").split()]
    shingles = [b" ".join(w[i:i + words]) for i in range(max(1, len(w) - words + 1))] if w else []
    h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def components(prints):
    """Brute force over all pairs."""
    ids = sorted(prints)
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if low[j] < low[i] and (prints[i] ^ prints[j]).bit_count() <= 2:
                    low[i], changed = low[j], True
    return low


@pytest.mark.parametrize("text", [
    None, "", " \t\n", "one", "One TWO", "ÀÉ b c", "a b c d a b c d", "x\x0by\x1cz \x00 w", "w " * 70_000,
    " ".join(str(i % 977) for i in range(3000)),
])
def test_fingerprint(text):
    assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_index_finds_all_pairs():
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 1 << 64, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 30, 3)).astype(np.uint64)
    bits = np.unique((seeds[:, None] ^ np.bitwise_xor.reduce(flips, axis=2)).ravel())
    group = np.sort(rng.integers(0, 3, len(bits)))
    want = {(i, j) for i in range(len(bits)) for j in range(i + 1, len(bits))
            if group[i] == group[j] and int(bits[i] ^ bits[j]).bit_count() <= 2}
    got = [(int(a), int(b)) for x, y in simhash._GrayIndex(bits, group).pairs(2) for a, b in zip(x, y)]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("limit", [200_000, 5])
def test_components_match_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "GROUP_LIMIT", limit)
    rng = random.Random(limit)
    words = [f"w{i}" for i in range(300)]
    rows = [(3, None), (9, ""), (1000, "   ")]
    for i in range(25):
        base = rng.choices(words, k=rng.choice([1, 2, 30, 400]))
        for j in range(8):
            copy = list(base)
            for _ in range(j % 4):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((i * 31 + j + 10, " ".join(copy)))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.id: (r.fp % (1 << 64), r.component) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    low = components(prints)
    assert got == {i: (prints[i], low[i]) for i in prints}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, fp string")
    assert simhash.near_duplicates(docs).count() == 0
