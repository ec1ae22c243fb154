"""Regressors of Spark beside the library's own models: validated, averaged and stacked."""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from restartcast.ml import ensembles as E
from restartcast.ml.estimators import SparkRegressor
from restartcast.ml.models import ElasticNet


def test_a_spark_regressor_is_validated_averaged_and_stacked(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(60, 3))
    y = x @ [1.0, -2.0, 0.5] + 3 + rng.normal(size=60)
    fold = np.arange(60) % 3
    rows = spark.createDataFrame([("train", i, v.tolist(), float(t), int(f)) for i, (v, t, f) in enumerate(zip(x, y, fold))], "source string, line_no long, features array<double>, label double, fold int")
    models = [SparkRegressor(LinearRegression(), "stock"), ElasticNet(alpha=0.0, l1_ratio=0.0, name="own")]
    fits = E.fit_groups(rows.withColumn("sets", E.cv_sets("fold", 3)), [0, 1, 2], models, d=3)
    odd = spark.createDataFrame([("train", 100, None, None, 0), ("train", 101, [0.0] * 3, None, 7)], rows.schema)
    held = E.predict_groups(fits, models, rows.unionByName(odd), "fold").withColumn("mean", E.mean_of(["stock", "own"]))
    got = held.orderBy("line_no").toPandas()

    design = np.column_stack([np.ones(60), x])
    want = np.array([design[i] @ np.linalg.lstsq(design[fold != fold[i]], y[fold != fold[i]], rcond=None)[0] for i in range(60)])
    for name in ("stock", "own", "mean"):
        assert np.allclose(got[name][:60], want, atol=1e-5)
        assert got[name][60:].isna().all()

    stacked = held.where("line_no < 60").select("source", "line_no", F.lit(0).alias("group"), F.array("stock", "own").alias("features"), "label")
    meta = E.meta_model()
    fitted = meta.fit(stacked, [0], d=2)
    error = stacked.withColumn("p", meta.predict(fitted, stacked, "group", d=2)).agg(F.avg((F.col("p") - F.col("label")) ** 2)).first()[0]
    assert error < 0.5 * y.var()
