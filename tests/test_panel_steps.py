"""Panels read from CSV, stored tables, the report of left-out rows and tables that change between queries."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from restartcast.plans import model_jobs, panel_jobs

PANELS = ("unit_readings", "scoring_readings")


def test_csv_panels_equal_parquet_panels(spark, tiny, tmp_path):
    for name in PANELS:
        panel = spark.read.parquet(f"{tiny}/{name}.parquet").repartition(3)
        panel.select(*reversed(panel.columns)).write.option("header", True).csv(f"{tmp_path}/{name}.csv")
    got = panel_jobs.panel_ingest(spark, str(tmp_path), fmt="csv")
    want = panel_jobs.panel_ingest(spark, tiny)
    assert got.dtypes == want.dtypes
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty()


def test_field_of_wrong_type_fails(spark, tiny, tmp_path):
    for name in PANELS:
        # The unreadable value is made up for the test.
        panel = spark.read.parquet(f"{tiny}/{name}.parquet").limit(5).withColumn("var1", F.lit("12,5x"))
        panel.write.option("header", True).csv(f"{tmp_path}/{name}.csv")
    with pytest.raises(PySparkException):
        panel_jobs.panel_ingest(spark, str(tmp_path), fmt="csv")


def test_stored_features_are_overwritten(spark, tiny, tmp_path):
    out = str(tmp_path / "features")
    first = panel_jobs.event_feature_build(spark, tiny, out).count()
    assert panel_jobs.event_feature_build(spark, tiny, out).count() == first == spark.read.parquet(out).count()


def test_left_out_rows_are_reported(spark, tiny):
    report = Observation()
    rows = panel_jobs.feature_matrix(spark, tiny, report).collect()
    assert report.get["train_rows_left_out"] == sum(r["split"] == "train" and not r["complete"] for r in rows)


def test_changed_table_gives_new_fit(spark, tiny, tmp_path):
    folder = str(tmp_path)
    for name in (*PANELS, "marker_fixes"):
        spark.read.parquet(f"{tiny}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    before = {r["term"]: r["coefficient"] for r in model_jobs.lasso_fit(spark, folder).collect()}
    doubled = spark.read.parquet(f"{tiny}/unit_readings.parquet").withColumn("target", F.col("target") * 2)
    doubled.write.mode("overwrite").parquet(f"{folder}/unit_readings.parquet")
    after = {r["term"]: r["coefficient"] for r in model_jobs.lasso_fit(spark, folder).collect()}
    assert before != after
