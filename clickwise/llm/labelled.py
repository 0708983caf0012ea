"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: Column) -> Column:
    """Whether a document is kept from training: a fifth, by the CRC-32 of its id as text."""
    return F.crc32(id_column.cast("string").cast("binary")) % 5 == 0


def balanced_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents outside the held-out fifth, half of
    them with label 1 if there are as many. The choice follows a hash of the id; only the ids
    of the sample are broadcast, so the texts aren't moved."""
    known = labels.where(~held_out(F.col(id_col))).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
    halves = [known.where(F.col("label") == c).orderBy(F.xxhash64("_id"), "_id").limit(rows // 2) for c in (0, 1)]
    chosen = halves[0].union(halves[1])
    return docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id")).select(
        F.coalesce(F.col(text_col), F.lit("")).alias("text"), "label")
