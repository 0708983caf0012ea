"""``pyspark.ml`` stages over the DataFrame operators, so the features compose in a
``Pipeline`` and fit together with MLlib estimators.

* ``DateFeatures`` appends the seven calendar parts of a time column.
* ``TargetRateEncoder`` fits confidence-weighted target scores per group;
  ``TargetRateModel`` attaches them and keeps the fitted table, which it can save as Parquet.
* ``GroupStatistics`` appends per-group statistics named ``{prefix}_{stat}``.
* ``MinMaxColumns`` fits per-column bounds; ``MinMaxColumnsModel`` rescales named columns.

Group keys may be given as one name or a list. Unknown statistics and clashing output
names raise ``ValueError`` when the stage runs. ``TargetRateModel`` holds a fitted table, so
it is saved with its own ``save``/``load`` rather than through ``Pipeline.save``.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasLabelCol, HasOutputCol
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.calendar import CALENDAR_COLUMNS, calendar_parts
from clickwise.functions.rates import DEFAULT_SATURATION
from clickwise.operators.group_stats import StatSpec, group_statistics
from clickwise.operators.scaling import MinMaxBounds, apply_min_max, fit_min_max
from clickwise.operators.target_encoding import RateSpec, attach_target_rates, target_rate_table


def _keys(value) -> list[str]:
    return [value] if isinstance(value, str) else list(value)


class _HasGroupByCols(Params):
    groupByCols = Param(Params._dummy(), "groupByCols", "group key columns", TypeConverters.toListString)

    def setGroupByCols(self, value):
        return self._set(groupByCols=_keys(value))

    def getGroupByCols(self) -> list[str]:
        return self.getOrDefault(self.groupByCols)


class DateFeatures(Transformer, HasInputCol):
    """Append dt_day, dt_hour, dt_minute, dt_second, dt_dayofyear, dt_dayofweek and
    dt_weekofyear of ``inputCol``."""

    @keyword_only
    def __init__(self, *, inputCol: str = "click_time"):
        super().__init__()
        self._set(**self._input_kwargs)

    def getOutputColumns(self) -> list[str]:
        return list(CALENDAR_COLUMNS)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(calendar_parts(self.getInputCol()))


class TargetRateEncoder(Estimator, HasLabelCol, HasOutputCol, _HasGroupByCols):
    """Fit the confidence-weighted label rate of each group of ``groupByCols``."""

    saturation = Param(Params._dummy(), "saturation", "labelled rows at full confidence",
                       TypeConverters.toFloat)
    unseenValue = Param(Params._dummy(), "unseenValue", "score of keys absent from the fit; "
                        "NaN keeps NULL", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, labelCol: str = "is_attributed", outputCol: str | None = None,
                 groupByCols=None, saturation: float = DEFAULT_SATURATION, unseenValue: float = float("nan")):
        super().__init__()
        self._setDefault(saturation=DEFAULT_SATURATION, unseenValue=float("nan"))
        kwargs = dict(self._input_kwargs)
        if "groupByCols" in kwargs:
            kwargs["groupByCols"] = _keys(kwargs["groupByCols"])
        if kwargs.get("outputCol") is None and "groupByCols" in kwargs:
            kwargs["outputCol"] = "cond_" + "_".join(kwargs["groupByCols"])
        self._set(**{k: v for k, v in kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "TargetRateModel":
        keys = self.getGroupByCols()
        table = target_rate_table(dataset, keys, self.getLabelCol(), self.getOrDefault(self.saturation))
        model = TargetRateModel(table.select(*keys, "score", "n"), keys, self.getOutputCol(),
                                self.getOrDefault(self.unseenValue))
        return model


class TargetRateModel(Model):
    """Attach fitted group scores; NULL keys get NULL, unseen keys ``unseen``."""

    def __init__(self, table: DataFrame, keys: list[str], output: str, unseen: float = float("nan")):
        super().__init__()
        self.table, self.keys, self.output, self.unseen = table, list(keys), output, unseen

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spec = RateSpec(tuple(self.keys), self.output)
        fitted = self.table.select(*self.keys, "score", F.lit(True).alias("_seen"))
        unseen = None if self.unseen != self.unseen else self.unseen
        return attach_target_rates(dataset, {spec: fitted}, unseen=unseen)

    def save(self, path: str) -> None:
        """Store the fitted table and the parameters as Parquet under ``path``."""
        spark = self.table.sparkSession
        self.table.write.parquet(f"{path}/table")
        meta = json.dumps({"keys": self.keys, "output": self.output, "unseen": self.unseen})
        spark.createDataFrame([(meta,)], "meta string").write.parquet(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TargetRateModel":
        meta = json.loads(spark.read.parquet(f"{path}/meta").first()["meta"])
        return TargetRateModel(spark.read.parquet(f"{path}/table"), meta["keys"], meta["output"], meta["unseen"])


class GroupStatistics(Transformer, HasInputCol, _HasGroupByCols):
    """Append ``{prefix}_{stat}`` for each statistic of ``inputCol`` over ``groupByCols``:
    count, sum, mean, var (sample), distinct or nunique."""

    prefix = Param(Params._dummy(), "prefix", "output name prefix", TypeConverters.toString)
    statistics = Param(Params._dummy(), "statistics", "statistics to compute", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, prefix: str | None = None, groupByCols=None,
                 statistics=None):
        super().__init__()
        kwargs = dict(self._input_kwargs)
        if "groupByCols" in kwargs:
            kwargs["groupByCols"] = _keys(kwargs["groupByCols"])
        self._set(**{k: v for k, v in kwargs.items() if v is not None})

    def spec(self) -> StatSpec:
        return StatSpec.of(self.getGroupByCols(), self.getInputCol(), self.getOrDefault(self.statistics),
                           self.getOrDefault(self.prefix))

    def getOutputCols(self) -> list[str]:
        return self.spec().output_columns()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return group_statistics(dataset, [self.spec()])


class MinMaxColumns(Estimator, HasInputCols):
    """Fit min and max of each of ``inputCols``."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "MinMaxColumnsModel":
        return MinMaxColumnsModel(fit_min_max(dataset, self.getInputCols()))


class MinMaxColumnsModel(Model):
    """Replace each fitted column by ``(x - min) / (max - min)``; constant columns map to 0.5."""

    def __init__(self, bounds: MinMaxBounds):
        super().__init__()
        self.bounds = bounds

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return apply_min_max(dataset, self.bounds)
