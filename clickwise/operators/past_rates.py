"""Target scores as they were known when a row's day began.

A score from the whole log includes the row's own label and those of later days, which
inflates a classifier's quality. Here a row sees only labels of earlier days, and of those only
installs that had been reported by then.

Labels are first counted per group and day, so the running totals work on a table with one row
per group and day, never on the log. The log then meets that small table once per score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.rates import DEFAULT_SATURATION, weighted_rate
from clickwise.operators.target_encoding import CATEGORY_RATE_SPECS, RateSpec, all_present
from clickwise.session import cut_lineage


def past_rate_table(df: DataFrame, keys: Sequence[str], time_col: str = "click_time",
                    known_col: str = "attributed_time", label: str = "is_attributed",
                    saturation: float = DEFAULT_SATURATION) -> DataFrame:
    """``keys``, ``day`` and ``score`` for every group and day on which the group has rows.

    ``score`` counts labelled rows of the days before, and as conversions those of them whose
    ``known_col`` lies before that day too. A conversion without that time never counts. Without
    any labelled row before, the score is 0.
    """
    day, known = F.to_date(time_col), F.to_date(known_col)
    converted = (F.col(label) == 1) & known.isNotNull()
    counts = (df.where(all_present([*keys, time_col]))
              .groupBy(*keys, day.alias("_day"), F.when(converted, F.greatest(day, known)).alias("_known"))
              .agg(F.count(label).alias("_n")))
    # A click counts from the day after it on, a conversion from the day after it became known.
    events = counts.select(*keys, F.inline(F.array(
        F.struct(F.col("_day").alias("day"), F.col("_n").alias("n"), F.lit(0).cast("bigint").alias("s")),
        F.struct(F.col("_known").alias("day"), F.lit(0).cast("bigint").alias("n"), F.col("_n").alias("s")))))
    daily = events.where("day IS NOT NULL").groupBy(*keys, "day").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    score = weighted_rate(F.sum("s").over(before), F.sum("n").over(before), saturation)
    return daily.select(*keys, "day", F.coalesce(score, F.lit(0.0)).alias("score"))


def attach_past_rates(df: DataFrame, specs: Sequence[RateSpec] = CATEGORY_RATE_SPECS,
                      time_col: str = "click_time", known_col: str = "attributed_time",
                      label: str = "is_attributed", saturation: float = DEFAULT_SATURATION) -> DataFrame:
    """Append one score column per spec. A row without a key or a time gets NULL; row count and
    column order stay. Score tables are stored first, so that joins know their size."""
    out, columns = df.withColumn("_click_day", F.to_date(time_col)), list(df.columns)
    for spec in specs:
        table = cut_lineage(past_rate_table(df, spec.keys, time_col, known_col, label, saturation))
        table = table.withColumnsRenamed({"day": "_click_day", "score": f"_past_{spec.output}"})
        columns.append(F.col(f"_past_{spec.output}").alias(spec.output))
        out = out.join(table, [*spec.keys, "_click_day"], "left")
    return out.select(*columns)
