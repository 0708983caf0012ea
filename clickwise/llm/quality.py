"""Text quality by the votes of the nearest labelled documents.

A document is described by its words, by their shapes (letters, capitals, digits and symbols, with
runs shortened) and by how often a word repeats the one before. Latent semantic analysis of a
bounded labelled sample turns these counts into short vectors. The labelled vectors are
broadcast, each task computes the exact cosines of its documents with all of them in blocks,
and the nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.labelled import balanced_sample, held_out
from clickwise.llm.texts import byte_view

#: Labelled documents that the model is fitted on and broadcasts, at most.
SAMPLE_ROWS = 4000
_SHAPES = 1024
_WORDS = 1024
_TERMS = _SHAPES + _WORDS
_RANK = 48
_NEIGHBOURS = 25
_BLOCK = 512

# The shape of each byte: a for small letters and all beyond ASCII, A for capitals, 0 for digits.
_SHAPE = np.array([ord("a") if b >= 128 or chr(b).islower() else ord("A") if chr(b).isupper()
                   else ord("0") if chr(b).isdigit() else b for b in range(256)], np.uint8)
_MARKS = b".,;:!?()[]\"'"


def term_counts(texts: pa.Array) -> np.ndarray:
    """Counts for each text: repeated neighbours in column 0, then hashed word shapes, then hashed
    words in lower case."""
    data, offsets = byte_view(texts)
    out, column, word_column = np.zeros((len(texts), _TERMS), np.float32), {}, {}
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        if a == b:
            continue
        shape = _SHAPE[data[a:b]]
        change = np.concatenate(([True], shape[1:] != shape[:-1]))
        for term, n in Counter(shape[change].tobytes().split()).items():
            at = column.get(term)
            if at is None:
                at = 1 + zlib.crc32(term) % (_SHAPES - 1)
                if len(column) < 1 << 16:
                    column[term] = at
            out[i, at] += n
        words = data[a:b].tobytes().split()
        out[i, 0] = sum(map(eq, words, words[1:]))
        for word, n in Counter(words).items():
            at = word_column.get(word)
            if at is None:
                at = _SHAPES + zlib.crc32(word.lower().strip(_MARKS)) % _WORDS
                if len(word_column) < 1 << 16:
                    word_column[word] = at
            out[i, at] += n
    return out


class NeighbourVotes:
    """Latent vectors of labelled documents and the projection that made them."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray):
        self.idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        self.axes = np.eye(_TERMS, dtype=np.float32)
        weighted = self._project(counts)
        _, axes = np.linalg.eigh(weighted.T @ weighted)
        self.axes = np.ascontiguousarray(axes[:, ::-1][:, :_RANK]).astype(np.float32)
        self.vectors, self.labels = self._project(counts), labels.astype(np.float32)

    def _project(self, counts: np.ndarray) -> np.ndarray:
        parts = counts[:, :_SHAPES], counts[:, _SHAPES:]
        share = np.sqrt(np.hstack([p / np.maximum(p.sum(axis=1, keepdims=True), 1) for p in parts]))
        vectors = (share * self.idf) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Weighted share of label 1 among the nearest; with none alike, that of the sample."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosines = self._project(counts) @ self.vectors.T
        k = min(_NEIGHBOURS, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 0) ** 8
        votes = (weight * self.labels[near]).sum(axis=1) + 1e-6 * self.labels.mean()
        return np.clip(votes / (weight.sum(axis=1) + 1e-6), 0, 1).astype(np.float64)


def fit(labelled: DataFrame) -> NeighbourVotes:
    """Fit on a bounded frame of (text, label); only counts of terms reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = term_counts(batch.column(0))
            rows = [np.ascontiguousarray(r).tobytes() for r in np.minimum(counts, 65535).astype(np.uint16)]
            yield pa.record_batch([pa.array(rows, pa.binary()), batch.column(1)], ["counts", "label"])
    rows = labelled.select("text", "label").mapInArrow(run, "counts binary, label int").collect()
    counts = np.frombuffer(b"".join(r.counts for r in rows), np.uint16).reshape(-1, _TERMS)
    order = np.lexsort(counts.T[:8])
    return NeighbourVotes(counts[order].astype(np.float32), np.array([r.label for r in rows], np.int64)[order])


def score_quality(docs: DataFrame, model: NeighbourVotes, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``score``, the likelihood of label 1 from 0 to 1. Null and empty
    texts get the share of label 1 in the sample. A column named score is replaced."""
    docs = docs.drop("score")
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)
    names = [*docs.columns, "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at)
            scores = [shared.value.score(term_counts(texts.slice(i, _BLOCK))) for i in range(0, len(texts), _BLOCK)]
            yield pa.record_batch([*batch.columns, pa.array(np.concatenate([np.empty(0), *scores]))], names)
    return docs.mapInArrow(run, docs.withColumn("score", F.lit(0.0)).schema)


def fitted_on(spark: SparkSession, base_dir: str) -> NeighbourVotes:
    """The model for the quality labels in a folder of tables."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels"))
    return fit(balanced_sample(docs, labels, "quality", SAMPLE_ROWS))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score; those below 0.3 count as poor."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return score_quality(docs, fitted_on(spark, base_dir)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
