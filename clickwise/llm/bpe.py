"""Byte-level BPE encoding and decoding that reuses chunks shared between documents.

A rolling hash cuts each text into chunks at content-defined places, so a passage that several
documents share gives the same chunks in all of them. A chunk is encoded once per task and
kept. Its first and last few characters depend on what stands beside it; these ends are joined
with those of the neighbouring chunks and encoded again, from the last token boundary that
holds in the left chunk on its own to the first that holds in the right one. Both encodings
agree there whatever the texts around are, so the result equals encoding the whole text.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.llm.texts import byte_view, gram_hashes, prefix_sums, slices

# The split pattern of byte-level tokenizers that set "use_regex".
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A word starts here in any context: the space ends what stands before it.
_BOUNDARY = re.compile(rb"(?<=[A-Za-z0-9.,]) (?=[A-Za-z])")
_GRAM = 16
_CHUNK_BYTES = 512
_KEPT_BYTES = 32 << 20
# The split pattern can't match white space of about a million characters; longer runs than
# this are cut out before it sees them. The class is the one that \s stands for there.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: printable Latin-1 characters
    for themselves, then the letters from U+0100 on for the other bytes in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encoder and decoder of one vocabulary file in the format of the tokenizers library.

    Takes byte-level BPE files without normaliser whose ids follow the order of the merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split, letters = spec["model"], spec["pre_tokenizer"], _byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in model["vocab"].items() if t not in special}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if (split["type"], split["add_prefix_space"], spec["normalizer"]) != ("ByteLevel", False, None) \
                or merged != sorted(merged) or any(re.search(r"\s", s) for s in special):
            raise ValueError(f"{path} isn't a plain byte-level BPE vocabulary")
        self._bpe = tiktoken.Encoding("file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._piece = tiktoken.Encoding("piece", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self._special = tuple(special)
        self.bytes_of = {i: b for b, i in ranks.items()} | {i: s.encode() for s, i in special.items()}
        self._kept: dict[bytes, tuple[bytes, list[int], bytes]] = {}
        self._size = 0

    def _encode(self, raw: bytes) -> list[int]:
        if len(raw) < 50_000:
            return self._bpe.encode(raw.decode(), allowed_special="all") if raw else []
        text, ids, at = raw.decode(), [], 0
        for space in _LONG_SPACE.finditer(text):
            # The last character before a word isn't part of the run: a space belongs to the word.
            ends = space.end() == len(text) or text.startswith(self._special, space.end())
            stop = space.end() - (not ends)
            ids += self._bpe.encode(text[at:space.start()], allowed_special="all")
            ids += self._piece.encode_ordinary(text[space.start():stop])
            at = stop
        return ids + self._bpe.encode(text[at:], allowed_special="all")

    def encode_array(self, text: str) -> np.ndarray:
        """Token ids of one text as unsigned 32-bit numbers, encoded as a whole."""
        if len(text) < 50_000:
            return self._bpe.encode_to_numpy(text, allowed_special="all")
        return np.array(self._encode(text.encode()), np.uint32)

    def _chunk(self, raw: bytes) -> tuple[bytes, list[int], bytes] | None:
        """Left end, ids of the middle and right end of a chunk; None without a word boundary."""
        known = self._kept.get(raw)
        if known is None:
            first = _BOUNDARY.search(raw)
            if first is None:
                return None
            at, last = first.start(), first.start()
            for width in (64, len(raw)):
                ends = [m.start() for m in _BOUNDARY.finditer(raw, max(at, len(raw) - width))]
                if ends:
                    last = ends[-1]
                    break
            known = raw[:at], self._encode(raw[at:last]), raw[last:]
            if self._size > _KEPT_BYTES:
                self._kept.clear()
                self._size = 0
            self._kept[raw] = known
            self._size += len(raw) + 8 * len(known[1])
        return known

    def encode_batch(self, texts: pa.Array) -> Iterator[list[int]]:
        """Token ids of each text; a null text is empty."""
        data, offsets = byte_view(texts)
        for a, b in slices(offsets):
            part = data[offsets[a]:offsets[b]]
            cuts = np.flatnonzero(gram_hashes(prefix_sums(part), _GRAM) % np.uint64(_CHUNK_BYTES) == 0)
            part, starts = part.tobytes(), (offsets[a:b + 1] - offsets[a]).tolist()
            own = np.split(cuts, np.searchsorted(cuts, starts[1:-1])) if b - a > 1 else [cuts]
            for start, stop, inner in zip(starts, starts[1:], own):
                ids, open_from, at = [], start, start
                for cut in [*inner.tolist(), stop]:
                    chunk = self._chunk(part[at:cut]) if cut > at else None
                    if chunk is not None:
                        ids += self._encode(part[open_from:at + len(chunk[0])])
                        ids += chunk[1]
                        open_from = cut - len(chunk[2])
                    at = cut
                ids += self._encode(part[open_from:stop])
                yield ids

    def decode(self, ids: list[int]) -> str:
        """Text of token ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """The documents with ``token_ids`` in place of their text; a null text is an empty one. The
    vocabulary file must be readable under the same path on all machines."""
    kept = [c for c in docs.columns if c not in (text_col, "token_ids")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                ids = pa.array(codec.encode_batch(some.column(len(kept))), pa.list_(pa.int32()))
                yield pa.record_batch([*some.columns[:-1], ids], [*kept, "token_ids"])
    schema = docs.select(*kept).schema.add("token_ids", T.ArrayType(T.IntegerType()))
    return docs.select(*kept, text_col).mapInArrow(run, schema)


def decode_documents(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """The documents with their text in place of ``token_ids``; without ids the text is empty."""
    kept = [c for c in docs.columns if c not in (text_col, "token_ids")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                texts = pa.array([codec.decode(ids or []) for ids in some.column(len(kept)).to_pylist()], pa.string())
                yield pa.record_batch([*some.columns[:-1], texts], [*kept, text_col])
    schema = docs.select(*kept).schema.add(text_col, T.StringType())
    return docs.select(*kept, "token_ids").mapInArrow(run, schema)


def round_trip(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text: its id, the number of tokens, and SHA-256 digests of the
    ids (decimal, joined by commas) and of the decoded text. A null text is an empty one; each row
    gives a row, also where ids repeat."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary)
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = [(len(ids), sha(",".join(map(str, ids))), sha(codec.decode(ids)))
                    for ids in codec.encode_batch(batch.column(1))]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))]
            if rows:
                yield pa.record_batch([batch.column(0), *columns],
                                      ["id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(
        run, "id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def byte_bpe_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of every document's encoding and of its decoded text."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return round_trip(docs, byte_bpe_vocabulary()).withColumnRenamed("id", "doc_id")
