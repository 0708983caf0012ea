import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickwise.llm import packing
from clickwise.llm.bpe import byte_bpe_vocabulary


def check_places(rows, capacity):
    """Every sequence is filled from 0 without gaps and holds at most ``capacity``."""
    sequences = {}
    for length, sequence, offset in rows:
        sequences.setdefault(sequence, []).append((offset, length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def fewest(lengths, capacity):
    """Sequences that the best packing needs, by trying all ways."""
    best = len(lengths)

    def add(left, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if not left:
            best = len(rooms)
            return
        for i in {r: i for i, r in enumerate(rooms) if r >= left[0]}.values():
            add(left[1:], rooms[:i] + [rooms[i] - left[0]] + rooms[i + 1:])
        add(left[1:], rooms + [capacity - left[0]])
    add(sorted(lengths, reverse=True), [])
    return best


def expand(slots):
    return [(s.length, s.sequence + i // s.per_sequence, s.offset + i % s.per_sequence * s.length)
            for s in slots.itertuples() for i in range(s.documents)]


def test_plans_are_close_to_the_best_packing():
    rng = random.Random(5)
    extra = 0
    for _ in range(60):
        lengths = [rng.choice([1, 3, 10, 20, 21, 33, 34, 50, 51, 60, 99, 100]) for _ in range(rng.randint(1, 9))]
        rows = expand(packing.plan_sequences(np.bincount(lengths, minlength=101)))
        assert sorted(r[0] for r in rows) == sorted(lengths)
        extra += check_places(rows, 100) - fewest(lengths, 100)
    assert extra <= 2


def test_plans_stay_small_and_full_for_many_documents():
    counts = np.zeros(1025, np.int64)
    rng = np.random.default_rng(3)
    np.add.at(counts, np.clip(rng.lognormal(6, 1, 50_000), 1, 1024).astype(int), 40_000_000)
    slots = packing.plan_sequences(counts)
    assert len(slots) < 10_000
    placed = slots.groupby("length")["documents"].sum()
    assert (placed == counts[placed.index]).all() and placed.sum() == counts.sum()
    used = (slots["sequence"] + (slots["documents"] - 1) // slots["per_sequence"]).max() + 1
    assert used <= 1.01 * (counts * np.arange(1025)).sum() / 1024


def test_pack_keeps_every_row(spark):
    rows = [(None if i % 9 == 0 else i % 40, 1 + i * 37 % 64, "x") for i in range(3000)]
    pieces = spark.createDataFrame(rows, "id bigint, length int, offset string").repartition(5)
    out = packing.pack(pieces, 64).collect()
    assert sorted((r.id or -1, r.length) for r in out) == sorted((i or -1, n) for i, n, _ in rows)
    used = check_places([(r.length, r.sequence_id, r.offset) for r in out], 64)
    assert used <= 1.02 * sum(r[1] for r in rows) / 64 + 1
    assert packing.pack(pieces.limit(0), 64).collect() == []


@pytest.mark.parametrize("length", [0, 65, None])
def test_lengths_outside_the_capacity_fail(spark, length):
    with pytest.raises(Exception, match="lengths must lie between 1 and 64"):
        packing.pack(spark.createDataFrame([(length,)], "length int"), 64).collect()


def test_sequences_hold_the_tokens_of_all_documents(spark):
    # Made-up texts: empty, missing, equal, very long and exactly as long as a sequence.
    texts = ["", None, "same words", "same words", "word " * 5000, " a" * 31, " a" * 32, " " * 60_000, "é日本 🙂"]
    docs = spark.createDataFrame([(i % 7, t) for i, t in enumerate(texts)], "doc_id int, text string")
    tokenizer = Tokenizer.from_file(byte_bpe_vocabulary())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    placed = packing.pack(packing.token_pieces(docs, byte_bpe_vocabulary(), 32, 2), 32)
    expected = []
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        cuts = list(range(len(ids), 0, -32))[::-1]
        for piece, stop in enumerate(cuts):
            start = cuts[piece - 1] if piece else 0
            expected.append((i % 7, piece, start, stop - start, zlib.crc32(np.array(ids[start:stop], "<u4").tobytes())))
    got = placed.collect()
    assert sorted((r.id, r.piece, r.start, r.length, zlib.crc32(r.token_bytes)) for r in got) == sorted(expected)
    sequences = {r.sequence_id: r for r in packing.packed_sequences(placed).collect()}
    for r in got:
        whole = sequences[r.sequence_id]
        assert whole.token_bytes[4 * r.offset:4 * (r.offset + r.length)] == r.token_bytes
        assert len(whole.token_bytes) == 4 * whole.length <= 128
