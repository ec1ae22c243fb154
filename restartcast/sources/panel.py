"""Typed scans of the panels.

Panels are read with the declared 30-column schema (Parquet by default, CSV
with a header as the exported alternative, whose columns may come in any order).  NaN in any double column becomes
NULL; every other stored value is kept as it is, including zeros, the error
code -999 and out-of-domain values.  Filters and projections written after
these scans are pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restartcast.functions.columns import nan_to_null
from restartcast.schema import (
    DOUBLE_COLUMNS,
    FIXES_SCHEMA,
    PANEL_COLUMNS,
    PANEL_SCHEMA,
    SCORE,
    TRAIN,
)


def _scan(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    if fmt == "csv":
        # Read as text and cast by name: a field that does not fit its type fails instead of becoming NULL.
        lines = spark.read.option("header", True).option("enforceSchema", False).csv(path)
        return lines.select(*[F.col(f.name).cast(f.dataType) for f in schema])
    return spark.read.schema(schema).format(fmt).load(path)


def read_panel(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one panel with the declared schema, NaN turned into NULL."""
    df = _scan(spark, path, PANEL_SCHEMA, fmt)
    return df.select(
        *[nan_to_null(c).alias(c) if c in DOUBLE_COLUMNS else F.col(c) for c in PANEL_COLUMNS]
    )


def read_fixes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the restart-marker corrections (date_from, date_to, unit_id)."""
    return _scan(spark, path, FIXES_SCHEMA, fmt)


def with_source(df: DataFrame, source: str) -> DataFrame:
    """Prefix a panel with its source label ('train' or 'score')."""
    return df.select(F.lit(source).alias("source"), *PANEL_COLUMNS)


def ingest_panels(train: DataFrame, score: DataFrame) -> DataFrame:
    """Both panels as one typed table, each row marked with its source; no row dropped."""
    return with_source(train, TRAIN).unionByName(with_source(score, SCORE))


@dataclass(frozen=True)
class PanelTables:
    """The three inputs of the forecast job."""

    train: DataFrame
    score: DataFrame
    fixes: DataFrame


def load_tables(
    spark: SparkSession,
    folder: str,
    train_name: str = "unit_readings",
    score_name: str = "scoring_readings",
    fixes_name: str = "marker_fixes",
    fmt: str = "parquet",
) -> PanelTables:
    """Read the training panel, scoring panel and corrections stored in one folder."""
    ext = "" if fmt not in ("parquet", "csv") else f".{fmt}"
    def path(name: str) -> str:
        return os.path.join(folder, f"{name}{ext}")

    return PanelTables(
        train=read_panel(spark, path(train_name), fmt),
        score=read_panel(spark, path(score_name), fmt),
        fixes=read_fixes(spark, path(fixes_name), fmt),
    )


def tables_version(spark: SparkSession, folder: str) -> tuple:
    """Size and time of the three tables in a folder, which change when a table is written anew.

    A table stored as a folder is dated by the ``_SUCCESS`` file that each write renews, if it has one.
    """
    jvm = spark.sparkContext._jvm
    found = []
    for name in ("unit_readings", "scoring_readings", "marker_fixes"):
        path = jvm.org.apache.hadoop.fs.Path(os.path.join(folder, f"{name}.parquet"))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        mark = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
        content = fs.getContentSummary(path)
        dated = mark if fs.exists(mark) else path
        found.append((content.getLength(), content.getFileCount(), fs.getFileStatus(dated).getModificationTime()))
    return tuple(found)
