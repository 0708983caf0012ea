"""Confidence-weighted target-rate encoding.

``fit_target_rates`` aggregates a labelled table once per key set into a small score table
(one row per key value, partial aggregation before the shuffle, so a hot key costs one
partial row per task). ``attach_target_rates`` joins score tables back to any table:

* a row whose key is NULL gets NULL (NULL keys never form a group, never match key 0);
* a key present in the fitted table gets its score (NULL when the group had no labels);
* a key absent from the fitted table gets ``unseen`` (None keeps NULL; 0.0 for new data).

The join carries no broadcast hint: adaptive execution measures each score table at run
time and broadcasts it only below ``spark.sql.autoBroadcastJoinThreshold``, falling back to
a shuffle join (with skewed-partition splitting) otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.session import cut_lineage
from clickwise.functions.rates import DEFAULT_SATURATION, weighted_rate


def _as_keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def any_null(cols: Sequence[str]):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def all_present(cols: Sequence[str]):
    return ~any_null(cols)


def target_rate_table(df: DataFrame, keys: str | Sequence[str], label: str = "is_attributed",
                      saturation: float = DEFAULT_SATURATION) -> DataFrame:
    """One row per non-NULL key tuple: ``clicks``, ``n``, ``conversions`` and ``score``.

    ``clicks`` counts rows, ``n`` rows with a non-NULL label, ``conversions`` is the sum of
    the labels (NULL when there are none) and ``score`` the confidence-weighted rate.
    """
    keys = _as_keys(keys)
    grouped = (
        df.where(all_present(keys))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.count(label).alias("n"),
            F.sum(label).cast("bigint").alias("conversions"),
        )
    )
    return grouped.withColumn("score", weighted_rate("conversions", "n", saturation))


@dataclass(frozen=True)
class RateSpec:
    """Score the groups of ``keys`` into output column ``output``."""

    keys: tuple[str, ...]
    output: str

    @staticmethod
    def of(keys: str | Sequence[str], output: str | None = None) -> "RateSpec":
        keys = tuple(_as_keys(keys))
        return RateSpec(keys, output or "cond_" + "_".join(keys))


# The four category encodings of the click feature recipe.
CATEGORY_RATE_SPECS = (
    RateSpec(("app",), "cond_app"),
    RateSpec(("device",), "cond_device"),
    RateSpec(("os",), "cond_os"),
    RateSpec(("channel",), "cond_channel"),
)


def fit_target_rates(df: DataFrame, specs: Sequence[RateSpec], label: str = "is_attributed",
                     saturation: float = DEFAULT_SATURATION) -> dict[RateSpec, DataFrame]:
    """Fitted score tables, one per spec: keys, ``score`` and a ``_seen`` marker.

    They are stored, so that a join knows their size and doesn't shuffle the log to meet them."""
    return {
        spec: cut_lineage(target_rate_table(df, spec.keys, label, saturation)
                          .select(*spec.keys, "score", F.lit(True).alias("_seen")))
        for spec in specs
    }


def attach_target_rates(df: DataFrame, tables: Mapping[RateSpec, DataFrame],
                        unseen: float | None = None) -> DataFrame:
    """Append one score column per fitted table; keeps every input row and column order."""
    out = df
    for spec, table in tables.items():
        t = table.select(
            *spec.keys,
            F.col("score").alias(f"_score_{spec.output}"),
            F.col("_seen").alias(f"_seen_{spec.output}"),
        )
        joined = out.join(t, on=list(spec.keys), how="left")
        value = F.col(f"_score_{spec.output}")
        if unseen is not None:
            value = F.when(
                all_present(spec.keys) & F.col(f"_seen_{spec.output}").isNull(), F.lit(float(unseen))
            ).otherwise(value)
        out = joined.select(*out.columns, value.cast("double").alias(spec.output))
    return out


def target_rate_features(df: DataFrame, specs: Sequence[RateSpec] = CATEGORY_RATE_SPECS,
                         label: str = "is_attributed",
                         saturation: float = DEFAULT_SATURATION) -> DataFrame:
    """Score every row by its own table's groups, the row's own label included."""
    return attach_target_rates(df, fit_target_rates(df, specs, label, saturation))


def save_rate_tables(tables: Mapping[RateSpec, DataFrame], path: str) -> dict[RateSpec, str]:
    """Write fitted score tables as Parquet under ``path``; returns the folder of each."""
    written = {}
    for spec, table in tables.items():
        target = f"{path.rstrip('/')}/{spec.output}"
        table.write.mode("errorifexists").parquet(target)
        written[spec] = target
    return written


def load_rate_tables(spark, written: Mapping[RateSpec, str]) -> dict[RateSpec, DataFrame]:
    return {spec: spark.read.parquet(p) for spec, p in written.items()}
