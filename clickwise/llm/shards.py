"""Splitting documents into shards of bounded text size by ranges of their id."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def text_bytes(docs: DataFrame, text_col: str) -> int:
    return docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0


def shard_edges(docs: DataFrame, id_col: str, total_bytes: int, shard_bytes: int) -> np.ndarray:
    """Ids that divide the documents into about equal shards; a null id is below all of them."""
    shards = max(1, math.ceil(total_bytes / shard_bytes))
    cuts = [i / shards for i in range(1, shards)]
    return np.unique(np.array(docs.approxQuantile(id_col, cuts, 0.2 / shards) if cuts else [], np.float64))


def shard_of(edges: np.ndarray, id_column: Column) -> Column:
    """Number of the shard of each id: a greater id is never in a lower shard."""
    @F.pandas_udf(T.IntegerType())
    def place(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, ids.astype("float64").fillna(-np.inf), "right"))
    return place(id_column)
