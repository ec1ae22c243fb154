"""Panel, history and event queries.

Every function takes ``(spark, folder)``, where ``folder`` holds the three
tables ``unit_readings``, ``scoring_readings`` and ``marker_fixes``, and returns
a lazy DataFrame.  They all share the stages of ``FeatureJob``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from restartcast.functions.columns import log1p_guarded, month_flag_columns
from restartcast.operators import history as H
from restartcast.plans.features import EVENT_KEYS, FeatureJob
from restartcast.schema import FEATURES, PANEL_COLUMNS
from restartcast.session import output_folder
from restartcast.sources.panel import ingest_panels, load_tables, read_panel, tables_version

_JOBS: dict[tuple[int, str], tuple[tuple, FeatureJob]] = {}


def feature_job(spark: SparkSession, folder: str, **options) -> FeatureJob:
    """The feature job over the tables in ``folder`` (one lazy plan per session and folder, until a table changes)."""
    if options:
        return FeatureJob(load_tables(spark, folder), **options)
    key, version = (id(spark), folder), tables_version(spark, folder)
    known, job = _JOBS.get(key, (None, None))
    if known != version or job.tables.train.sparkSession is not spark:
        job = FeatureJob(load_tables(spark, folder))
        _JOBS[key] = version, job
    return job


def _stored(table: DataFrame, out: str) -> DataFrame:
    """Write a table as Parquet, in place of an earlier one at ``out``, and read it back."""
    table.write.mode("overwrite").parquet(out)
    return table.sparkSession.read.parquet(out)


def panel_ingest(spark: SparkSession, folder: str, out: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Both panels as one typed table with their source; NaN becomes NULL, nothing is dropped.

    The table is written to ``out``, by default a fresh folder at the shared
    checkpoint location.  ``fmt`` is the form of the panels: parquet or csv.
    """
    train, score = (read_panel(spark, f"{folder}/{name}.{fmt}", fmt) for name in ("unit_readings", "scoring_readings"))
    return _stored(ingest_panels(train, score), out or output_folder(spark, "panel"))


def marker_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The training panel with marker_fixes applied; one row per input row."""
    return feature_job(spark, folder).repaired.select(*PANEL_COLUMNS)


def panel_union(spark: SparkSession, folder: str) -> DataFrame:
    """The repaired training panel followed by the scoring panel."""
    return feature_job(spark, folder).panel


def drop_downtime(spark: SparkSession, folder: str) -> DataFrame:
    """Kept rows (working days and restart markers) with their 1-based position ``pos``."""
    return feature_job(spark, folder).numbered.select("source", *PANEL_COLUMNS, "pos")


def select_events(spark: SparkSession, folder: str) -> DataFrame:
    """Kind-6 restarts with a previous kept target."""
    ev = feature_job(spark, folder).events
    return ev.select(*EVENT_KEYS, "target", F.col("target_lag1").alias("target_1"))


def unlabelled_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose target is exactly 0 (placeholders and uncorrected zero outputs)."""
    return feature_job(spark, folder).events.where(F.col("target") == 0).select(*EVENT_KEYS)


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Events with their split: 'train' before 2017-01-01, 'test' from it on."""
    return feature_job(spark, folder).events.select(*EVENT_KEYS, "split")


def entity_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Raw target lags 1 to 3 of every kept row, nothing filled."""
    h = feature_job(spark, folder).history
    return h.select(*EVENT_KEYS, *[F.col(f"target_lag{k}").alias(f"raw_target_{k}") for k in (1, 2, 3)])


def _padded(spark: SparkSession, folder: str, name: str, depth: int) -> DataFrame:
    h = feature_job(spark, folder).history
    return h.select(*EVENT_KEYS, *H.padded_lags(name, depth))


def padded_lags_var1(spark: SparkSession, folder: str) -> DataFrame:
    """Ten padded lags of var1 per kept row."""
    return _padded(spark, folder, "var1", 10)


def padded_lags_log_var1(spark: SparkSession, folder: str) -> DataFrame:
    """Ten padded lags of ln(1 + var1) per kept row."""
    return _padded(spark, folder, "log_var1", 10)


def padded_lags_target(spark: SparkSession, folder: str) -> DataFrame:
    """Five padded lags of the target per kept row."""
    return _padded(spark, folder, "target", 5)


def padded_lags_log_target(spark: SparkSession, folder: str) -> DataFrame:
    """Fifteen padded lags of ln(1 + target) per kept row."""
    return _padded(spark, folder, "log_target", 15)


_STAT_SIGNALS = ("var1", "log_var1", "log_target")


def _stat_input(spark: SparkSession, folder: str) -> DataFrame:
    return H.with_padded(feature_job(spark, folder).history, {s: 10 for s in _STAT_SIGNALS})


def lag_extrema(spark: SparkSession, folder: str) -> DataFrame:
    """Min and max over padded lags 1..10 of var1, log_var1 and log_target."""
    h = _stat_input(spark, folder)
    return h.select(*EVENT_KEYS, *[c for s in _STAT_SIGNALS for c in H.lag_extrema(s)])


def lag_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median over padded lags 1..10 of the three signals."""
    h = _stat_input(spark, folder)
    return h.select(*EVENT_KEYS, *[H.lag_median(s) for s in _STAT_SIGNALS])


def lag_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, sample variance and deviation over padded lags 1..10 of the three signals."""
    return H.lag_moments(_stat_input(spark, folder), list(_STAT_SIGNALS), EVENT_KEYS)


def ratio_features(spark: SparkSession, folder: str) -> DataFrame:
    """var1 and log_var1 over their previous value and their recent minimum."""
    h = _stat_input(spark, folder)
    return h.select(*EVENT_KEYS, *H.ratio_columns())


def diff_features(spark: SparkSession, folder: str) -> DataFrame:
    """var1 minus its previous value and its recent minimum; log_var1 minus its minimum."""
    h = _stat_input(spark, folder)
    return h.select(*EVENT_KEYS, *H.diff_columns())


_LOGGED = ["var1", "var2", "var3", "var4", "var5", "var6", "var7", "var8", "var9", "var15", "var20", "var22", "var23", "target"]


def log1p_columns(spark: SparkSession, folder: str) -> DataFrame:
    """ln(1 + x) of fourteen readings and the target for every kept row."""
    k = feature_job(spark, folder).kept
    return k.select(*EVENT_KEYS, *[log1p_guarded(c).alias(f"log_{c}") for c in _LOGGED])


def month_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar month and its twelve indicator columns for every kept row."""
    k = feature_job(spark, folder).kept
    return k.select(*EVENT_KEYS, F.month("reading_date").cast("int").alias("month"), *month_flag_columns("reading_date"))


def event_feature_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One row per restart event with its split, 42 model features and log label.

    The table is written to ``out``, by default a fresh folder at the shared checkpoint location.
    """
    return _stored(feature_job(spark, folder).features, out or output_folder(spark, "event_features"))


def feature_matrix(spark: SparkSession, folder: str, report: Observation | None = None) -> DataFrame:
    """Ordered feature arrays, labels and the fit flag of every event.

    While the rows are computed, Spark also counts the training events that no
    model can use for their NULLs: ``report.get["train_rows_left_out"]``, or the
    metric ``feature_matrix`` for listeners of the session.
    """
    rows = feature_job(spark, folder).feature_matrix.select(*EVENT_KEYS, "split", "features", "label", "complete")
    left_out = F.count_if((F.col("split") == "train") & ~F.col("complete"))
    return rows.observe(report or "feature_matrix", left_out.alias("train_rows_left_out"))


def expm1_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's target, log label and exp(log label) - 1."""
    t = feature_job(spark, folder).event_table
    return t.select(*EVENT_KEYS, "target", "log_label", F.expm1("log_label").alias("restored"))


def mape_metric(spark: SparkSession, folder: str) -> DataFrame:
    """MAPE of the previous-output baseline (target_1) on training events."""
    from restartcast.ml.metrics import mape

    ev = feature_job(spark, folder).events.where(F.col("split") == "train")
    return mape(ev, "target", "target_lag1")


def feature_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per split and model column: events and how many have the column NULL (86 rows)."""
    f = feature_job(spark, folder).features
    cols = [*FEATURES, "log_label"]
    stacked = f.select(
        "split",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().cast("int").alias("is_null")) for c in cols])
        ).alias("c"),
    ).groupBy("split", "c.column_name").agg(F.count(F.lit(1)).alias("n_events"), F.sum("c.is_null").alias("n_null"))
    spark_ = f.sparkSession
    grid = spark_.createDataFrame([(s, c) for s in ("train", "test") for c in cols], "split string, column_name string")
    return (
        grid.join(F.broadcast(stacked), ["split", "column_name"], "left")
        .select(
            "split",
            "column_name",
            F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
            F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null"),
        )
    )
