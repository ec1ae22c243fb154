"""Profile queries: correlations, distributions and pair views of events and kept rows.

These turn what is usually looked at as plots (a correlation heat map, a
histogram with a density overlay, scatter and pair plots) into tables that a
Spark job computes over all rows, so they can be audited and compared across
deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from restartcast.functions.columns import log1p_guarded
from restartcast.operators import profile as P
from restartcast.plans.panel_jobs import feature_job
from restartcast.schema import FEATURES
from restartcast.session import reliable_checkpoint

CORR_COLUMNS = ["target", *FEATURES]
TOP_K = 20


def _train_events(spark: SparkSession, folder: str) -> DataFrame:
    return feature_job(spark, folder).event_table.where(F.col("split") == "train")


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of the output and the 42 features (1849 ordered pairs)."""
    rows = reliable_checkpoint(_train_events(spark, folder).select(*CORR_COLUMNS))
    return P.pairwise_correlation(rows, CORR_COLUMNS)


def top_correlated(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty columns most positively correlated with the output, and their mutual correlations."""
    corr = correlation_matrix(spark, folder)
    ranked = corr.where(F.col("col_a") == "target").select(
        F.col("col_b").alias("col"),
        F.row_number().over(Window.orderBy(F.col("r").desc_nulls_last(), F.col("col_b"))).cast("int").alias("rank"),
    ).where(F.col("rank") <= TOP_K)
    ra = ranked.select(F.col("col").alias("col_a"), F.col("rank").alias("rank_a"))
    rb = ranked.select(F.col("col").alias("col_b"))
    return corr.join(F.broadcast(ra), "col_a").join(F.broadcast(rb), "col_b").select("rank_a", "col_a", "col_b", "r")


def _var22_variants(spark: SparkSession, folder: str) -> DataFrame:
    """var22 of training events, raw and logged, written once so every pass sees the same rows."""
    ev = feature_job(spark, folder).events.where(F.col("split") == "train")
    return reliable_checkpoint(ev.select(
        F.explode(
            F.array(
                F.struct(F.lit("raw").alias("variant"), F.col("var22").cast("double").alias("x")),
                F.struct(F.lit("log1p").alias("variant"), log1p_guarded("var22").alias("x")),
            )
        ).alias("v")
    ).select("v.variant", "v.x"))


def histogram_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Freedman-Diaconis histogram of var22 over training events, raw and after ln(1 + x)."""
    return P.histogram(_var22_variants(spark, folder), "variant", "x")


def kde_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian density of var22 over training events on 200 grid points, raw and after ln(1 + x)."""
    return P.kde(_var22_variants(spark, folder), "variant", "x")


def pair_density(spark: SparkSession, folder: str) -> DataFrame:
    """50 x 50 joint counts of var7 and the output over all kept rows."""
    return P.grid_counts(feature_job(spark, folder).kept, "var7", "target", 50)


def target_lag_pair_density(spark: SparkSession, folder: str) -> DataFrame:
    """20-bin pair view of training events' output and previous kept output: joint grids and margins."""
    ev = feature_job(spark, folder).events.where(F.col("split") == "train")
    rows = ev.select(F.col("target").cast("double").alias("target"), F.col("target_lag1").cast("double").alias("target_1")).where(
        F.col("target").isNotNull() & F.col("target_1").isNotNull()
    )
    # All four views must read the same rows: write them once.
    rows = reliable_checkpoint(rows)
    parts = []
    for a, b in (("target", "target_1"), ("target_1", "target"), ("target", "target"), ("target_1", "target_1")):
        g = P.grid_counts(rows, a, b, 20)
        parts.append(g.select(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), "bin_a", "bin_b", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the events to forecast differ from the training events, feature by feature."""
    events = feature_job(spark, folder).features
    stacked = F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("x"), (F.col("split") == "test").alias("is_new")) for c in FEATURES]))
    names = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in FEATURES])).alias("name"))
    count = lambda c, name: F.coalesce(c, F.lit(0)).cast("bigint").alias(name)
    return names.join(P.distribution_distance(events.select(stacked)), "name", "left").select(
        F.col("name").alias("feature"), count("n_old", "n_train"), count("n_new", "n_test"), "distance", "n_outside"
    )
