"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("ad_clicks", "click_csv_lines", "score_requests", "scored_holdout")


def duck(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False):
        out.append(tuple(None if (x is pd.NaT or (not isinstance(x, (list, tuple)) and pd.isna(x)))
                         else _norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(spark_df, sql: str, base_dir: str, ordered: bool = False) -> None:
    got = spark_df.toPandas()
    want = duck(sql, base_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert _close(a, b), (a, b)


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x is None or y is None:
            if x is not y:
                return False
        elif isinstance(x, float) or isinstance(y, float):
            if not math.isclose(float(x), float(y), rel_tol=1e-6, abs_tol=1e-6):
                return False
        elif hasattr(x, "isoformat") and hasattr(y, "isoformat"):
            sx, sy = str(x), str(y)
            if len(sx) == 10 or len(sy) == 10:
                sx, sy = sx[:10], sy[:10]
                if sx != sy:
                    return False
            elif sx[:26] != sy[:26] and x != y:
                return False
        elif x != y:
            return False
    return True
