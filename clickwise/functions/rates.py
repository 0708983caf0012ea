"""Confidence-weighted conversion rate.

For a group with ``n`` labelled rows whose labels sum to ``s`` the score is

    (s / n) * min(1, ln(n) / ln(saturation))

The weight shrinks the rate of thin groups toward zero: a one-row group scores 0 and the
weight reaches 1 at ``saturation`` labelled rows. The score is NULL when ``n`` is 0. It is a
plain column expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SATURATION = 100000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def confidence_weight(n: str | Column, saturation: float = DEFAULT_SATURATION) -> Column:
    """``min(1, ln n / ln saturation)`` as DOUBLE; NULL unless ``n`` > 0."""
    if saturation <= 1:
        raise ValueError("saturation must exceed 1")
    n = _col(n)
    return F.when(
        n > 0, F.least(F.lit(1.0), F.log(n.cast("double")) / F.lit(math.log(saturation)))
    )


def weighted_rate(s: str | Column, n: str | Column,
                  saturation: float = DEFAULT_SATURATION) -> Column:
    """Confidence-weighted rate ``(s / n) * weight(n)``; NULL when ``n`` is 0 or NULL."""
    s, n = _col(s), _col(n)
    return F.when(n > 0, (s.cast("double") / n.cast("double")) * confidence_weight(n, saturation))
