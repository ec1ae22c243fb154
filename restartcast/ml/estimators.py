"""Estimators of ``pyspark.ml`` as members of the averages, stacks and validations.

Any estimator that is fitted on a vector column with labels, and whose model
adds predictions to a table, can stand beside the library's own models.
"""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restartcast.ml.models import D, Fitted, Model
from restartcast.ml.scaling import RobustScaler


class SparkRegressor(Model):
    """A regressor of ``pyspark.ml``; every training set gets a fresh copy of it.

    ``estimator`` must name its columns by ``featuresCol``, ``labelCol`` and
    ``predictionCol``, as regressors of Spark and pipelines that end in one do;
    the columns it reads are given under these names.  With ``scaled``,
    features are first scaled by median and interquartile range of the
    training set.
    """

    def __init__(self, estimator: Estimator, name: str, scaled: bool = False, features: str = "features", label: str = "label", prediction: str = "prediction"):
        self.estimator, self.name, self.scaled = estimator, name, scaled
        self.features, self.label, self.prediction = features, label, prediction

    def _vectors(self, rows: DataFrame, scaler: RobustScaler | None) -> DataFrame:
        values = F.col("_values")
        if scaler is not None:
            center, scale = (F.array(*[F.lit(float(v)) for v in side]) for side in (scaler.center, scaler.scale))
            values = F.transform(values, lambda x, i: (x - F.get(center, i)) / F.get(scale, i))
        return rows.withColumn(self.features, array_to_vector(values))

    def fit(self, rows: DataFrame, groups: list[int], d: int = D) -> Fitted:
        """One model for each training set in ``group`` that has rows."""
        scalers = self._scalers(rows, d)
        present = {r["group"] for r in rows.select("group").distinct().collect()}
        models = {}
        for g in sorted(present & set(groups)):
            own = rows.where(F.col("group") == g).select(F.col("features").alias("_values"), F.col("label").alias(self.label))
            models[g] = self.estimator.copy().fit(self._vectors(own, scalers.get(g)))
        return Fitted(models, {"scalers": scalers})

    def add_predictions(self, fitted: Fitted, rows: DataFrame, group_col: str) -> DataFrame:
        """``rows`` with a column of the model's name; null without features or without a model for the group."""
        kept = rows.columns
        whole = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row")
        packed = rows.select(whole, F.col("features").alias("_values"), F.col(group_col).alias("_group"))
        usable = F.col("_values").isNotNull() & F.coalesce(F.col("_group").isin(list(fitted.models)), F.lit(False))
        out = packed.where(~usable).select("_row", F.lit(None).cast("double").alias(self.name))
        for g, model in fitted.models.items():
            own = self._vectors(packed.where(usable & (F.col("_group") == g)).drop("_group"), fitted.extra["scalers"].get(g))
            out = out.unionByName(model.transform(own).select("_row", F.col(self.prediction).cast("double").alias(self.name)))
        return out.select("_row.*", self.name)
