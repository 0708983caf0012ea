"""Calendar parts of a timestamp as native Spark expressions.

``TIMESTAMP_NTZ`` inputs are read as wall-clock values; ``TIMESTAMP`` inputs follow the
session time zone. Fractions of a second are truncated, weeks are ISO weeks and days of the
week run from Sunday = 1 to Saturday = 7. A NULL time gives NULL parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output names of the seven calendar parts, in feature-slot order.
CALENDAR_COLUMNS = [
    "dt_day", "dt_hour", "dt_minute", "dt_second",
    "dt_dayofyear", "dt_dayofweek", "dt_weekofyear",
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_month(ts: str | Column) -> Column:
    return F.dayofmonth(_col(ts))


def hour_of_day(ts: str | Column) -> Column:
    return F.hour(_col(ts))


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    """The seven calendar parts of ``ts``, keyed by output name, all INT."""
    t = _col(ts)
    return {
        "dt_day": F.dayofmonth(t),
        "dt_hour": F.hour(t),
        "dt_minute": F.minute(t),
        "dt_second": F.second(t).cast("int"),
        "dt_dayofyear": F.dayofyear(t),
        "dt_dayofweek": F.dayofweek(t),
        "dt_weekofyear": F.weekofyear(t),
    }


def hour_start(ts: str | Column) -> Column:
    """``ts`` truncated to the hour as a wall-clock ``TIMESTAMP_NTZ``, independent of the
    session time zone."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def utc_instant(ts: str | Column) -> Column:
    """A wall-clock ``TIMESTAMP_NTZ`` read as a UTC instant (``TIMESTAMP``), for event-time
    watermarks, which need zone-aware time. Exact whatever the session time zone."""
    t = _col(ts)
    return F.make_timestamp(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
                            F.date_part(F.lit("SECOND"), t), F.lit("UTC"))
