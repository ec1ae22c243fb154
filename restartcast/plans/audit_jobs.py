"""Audit queries over the raw inputs and the feature job, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restartcast.operators import audit as A
from restartcast.operators.history import drop_downtime as keep_rows
from restartcast.operators.repair import repair_markers
from restartcast.plans.features import EVENT_KEYS, FeatureJob
from restartcast.plans.panel_jobs import feature_job
from restartcast.schema import EVENT_KIND, FEATURES, FIXES_SCHEMA, PANEL_SCHEMA
from restartcast.sources.panel import PanelTables, load_tables

_TABLES = ("unit_readings", "scoring_readings")


def _raw(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(os.path.join(folder, f"{name}.parquet"))


def panel_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Null, NaN, out-of-domain, repeat and unmatched counts of the three inputs; changes nothing."""
    train_raw = _raw(spark, folder, "unit_readings", PANEL_SCHEMA)
    parts = [A.panel_checks(_raw(spark, folder, t, PANEL_SCHEMA), t) for t in _TABLES]
    parts.append(A.fixes_checks(_raw(spark, folder, "marker_fixes", FIXES_SCHEMA), train_raw))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def suspect_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Kind-6 restart markers on zero-output training days, their next working day, and if a fix lists them."""
    t = load_tables(spark, folder)
    return A.suspect_markers(t.train, t.fixes)


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows surviving each stage of the feature job."""
    job = feature_job(spark, folder)
    t = job.tables

    def count(df: DataFrame, stage: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(F.lit(stage).alias("stage"), "n")

    ev = job.events
    parts = [
        count(t.train, "train_read"),
        count(t.score, "score_read"),
        count(t.fixes.select("unit_id", "date_from", "date_to").distinct(), "fixes_distinct"),
        count(repair_markers(t.train, t.fixes, flag_changes=True).where("repaired"), "rows_repaired"),
        count(job.kept, "kept"),
        count(ev, "events"),
        count(ev.where(F.col("split") == "train"), "train_events"),
        count(ev.where(F.col("split") == "test"), "test_events"),
        count(ev.where(F.col("target") == 0), "unlabelled"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repair_event_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Events that exist only with, or only without, the marker corrections."""
    t = load_tables(spark, folder)
    with_fix = FeatureJob(t).events.select(*EVENT_KEYS).withColumn("_a", F.lit(True))
    without = FeatureJob(t, repair=False).events.select(*EVENT_KEYS).withColumn("_b", F.lit(True))
    j = with_fix.join(without, EVENT_KEYS, "full")
    return j.where(F.col("_a").isNull() | F.col("_b").isNull()).select(
        *EVENT_KEYS, F.col("_a").isNotNull().alias("in_repaired")
    )


def placeholder_in_history(spark: SparkSession, folder: str) -> DataFrame:
    """Test events with zero placeholders of scoring restarts among their 15 previous kept rows."""
    from restartcast.operators.history import number_history

    job = feature_job(spark, folder)
    flag = (
        (F.col("source") == "score") & (F.col("var16") == 1) & (F.col("var27") == EVENT_KIND) & (F.col("target") == 0)
    ).cast("int")
    depth = 15
    h = number_history(job.kept, {"target": 1}, extra={"ph": (flag, depth)})
    ev = h.where((F.col("var16") == 1) & (F.col("var27") == EVENT_KIND) & F.col("target_lag1").isNotNull())
    ev = ev.where(F.col("reading_date") >= F.to_date(F.lit(job.cutoff)))
    lags = [F.coalesce(F.col(f"ph_lag{k}"), F.lit(0)) for k in range(1, depth + 1)]
    n = sum(lags[1:], lags[0])
    first = F.least(*[F.when(F.col(f"ph_lag{k}") == 1, F.lit(k)) for k in range(1, depth + 1)])
    return (
        ev.select(*EVENT_KEYS, n.cast("int").alias("n_placeholders"), first.cast("int").alias("first_lag"))
        .where(F.col("n_placeholders") > 0)
    )


def late_reading_recompute(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose features change when late-arriving rows are left out, and by how many features."""
    t = load_tables(spark, folder)
    train_on_time = A.late_flags(t.train).where(~F.col("late")).drop("late")
    score_on_time = A.late_flags(t.score).where(~F.col("late")).drop("late")
    full = FeatureJob(t).features
    part = FeatureJob(PanelTables(train_on_time, score_on_time, t.fixes)).features
    a = full.alias("a")
    b = part.select("source", "line_no", *[F.col(c).alias(f"b_{c}") for c in FEATURES], F.lit(True).alias("_present")).alias("b")
    j = a.join(b, ["source", "line_no"], "left")
    diffs = []
    for c in FEATURES:
        x, y = F.col(c).cast("double"), F.col(f"b_{c}").cast("double")
        same = (x.isNull() & y.isNull()) | (
            x.isNotNull() & y.isNotNull() & (F.abs(x - y) <= F.lit(1e-9) * F.greatest(F.abs(x), F.abs(y)))
        )
        diffs.append(F.when(same, 0).otherwise(1))
    n_changed = F.when(F.col("_present").isNull(), F.lit(len(FEATURES))).otherwise(sum(diffs[1:], diffs[0]))
    return (
        j.select(*EVENT_KEYS, n_changed.cast("int").alias("n_changed"), F.col("_present").isNull().alias("missing"))
        .where(F.col("n_changed") > 0)
    )
