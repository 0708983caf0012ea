import hashlib
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clickwise.llm import bpe


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(bpe.byte_bpe_vocabulary())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def made_up_texts():
    rng = random.Random(3)
    pieces = ["the", "don't", "I'LL", "  ", "\n\n", " \t ", "<|endoftext|>", "é", "日本語", "x" * 90, "12,5", "…", "%%%",
              " ", " ", "a\x00b", "🙂", "'s", ".", "word"]
    shared = " ".join(rng.choices(pieces, k=900))
    mixed = ["".join(rng.choice(["", " ", " "]) + rng.choice(pieces) for _ in range(n)) for n in range(0, 900, 13)]
    return ["", " ", None, "a", "b" * 30_000, "日本" * 9000, " " * 5000, shared, shared + "!", "x" + shared,
            *mixed, *[m + " " + shared for m in mixed[:20]]]


def test_equals_the_tokenizers_library(reference):
    texts = made_up_texts()
    codec = bpe.Codec(bpe.byte_bpe_vocabulary())
    for text, ids in zip(texts, codec.encode_batch(pa.array(texts, pa.string())), strict=True):
        assert ids == reference.encode(text or "", add_special_tokens=False).ids
        assert codec.decode(ids) == reference.decode(ids, skip_special_tokens=False) == (text or "")


@pytest.mark.parametrize("space", [" ", "\t", "\n", "\u3000", " \n"])
def test_very_long_white_space(reference, space):
    run = space * (2_000_000 // len(space))
    texts = [run, "one" + run + "word", run + "<|endoftext|>", "a" + run[:60_000] + ".b" + run[:70_001] + " c", run[:50_000] + "x"]
    codec = bpe.Codec(bpe.byte_bpe_vocabulary())
    for text, ids in zip(texts, codec.encode_batch(pa.array(texts)), strict=True):
        assert ids == reference.encode(text, add_special_tokens=False).ids


def test_decoding_restores_the_documents(spark):
    rows = [(i, t, i % 3) for i, t in enumerate(made_up_texts()[:60])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source int")
    path = bpe.byte_bpe_vocabulary()
    decoded = bpe.decode_documents(bpe.encode_documents(docs, path), path)
    assert sorted((r.doc_id, r.text, r.source) for r in decoded.collect()) == [(i, t or "", s) for i, t, s in rows]


def test_digests_and_ids(spark, reference):
    rows = [(i, t, "kept") for i, t in enumerate(made_up_texts()[:40])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, token_ids string")
    digests = {r.id: r for r in bpe.round_trip(docs, bpe.byte_bpe_vocabulary()).collect()}
    ids_of = {r.doc_id: r.token_ids for r in bpe.encode_documents(docs, bpe.byte_bpe_vocabulary()).collect()}
    for i, text, _ in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert ids_of[i] == ids and digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.round_trip(docs.limit(0), bpe.byte_bpe_vocabulary()).count() == 0
