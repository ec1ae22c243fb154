"""The composed feature job: raw panels and fixes in, one row per restart event out.

Steps, all lazy until an action:

1. read both panels with the declared schema (NaN -> NULL);
2. repair the training panel's restart markers;
3. append the scoring panel so scored rows see their unit's training history;
4. drop stopped days, number the kept history and take all lags in one
   skew-safe window pass (see ``operators.sequence``);
5. derive statistics, ratios, logs and month flags by projection;
6. keep kind-6 restarts with history and split them by date.

``FeatureJob`` exposes every intermediate table so audits and model jobs share
one plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restartcast.functions.columns import log1p_guarded, month_flag_columns, safe_div
from restartcast.operators.events import is_event, split_column
from restartcast.operators.history import (
    LAG_DEPTHS,
    STAT_DEPTH,
    drop_downtime,
    lag_median,
    number_history,
    padded_cols,
    with_padded,
)
from restartcast.functions.columns import row_min
from restartcast.operators.repair import repair_markers
from restartcast.operators.sequence import DEFAULT_BLOCK_ROWS, DEFAULT_CHUNK_ROWS
from restartcast.operators.sizing import DEFAULT_BROADCAST_ROWS
from restartcast.schema import DATE, DEFAULT_CUTOFF, EVENT_KIND, FEATURES, FLAG, KIND, SCORE, TARGET, TRAIN
from restartcast.sources.panel import PanelTables, with_source

EVENT_KEYS = ["source", "line_no", "unit_id", "reading_date"]


@dataclass
class FeatureJob:
    """Lazy DataFrames of every stage of the feature job over one set of tables."""

    tables: PanelTables
    cutoff: str = DEFAULT_CUTOFF
    repair: bool = True
    block_rows: int = DEFAULT_BLOCK_ROWS
    chunk_rows: int = DEFAULT_CHUNK_ROWS
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS
    depths: dict = field(default_factory=lambda: dict(LAG_DEPTHS))

    @cached_property
    def repaired(self) -> DataFrame:
        if not self.repair:
            return self.tables.train
        return repair_markers(self.tables.train, self.tables.fixes, self.broadcast_rows)

    @cached_property
    def panel(self) -> DataFrame:
        """Repaired training rows ('train') and scoring rows ('score'), matched by name."""
        return with_source(self.repaired, TRAIN).unionByName(with_source(self.tables.score, SCORE))

    @cached_property
    def kept(self) -> DataFrame:
        return drop_downtime(self.panel)

    @cached_property
    def numbered(self) -> DataFrame:
        """Kept rows with ``pos`` only."""
        return number_history(self.kept, {}, self.block_rows, self.chunk_rows, self.broadcast_rows)

    @cached_property
    def history(self) -> DataFrame:
        """Kept rows with ``pos`` and raw lags of var1, log_var1, target and log_target."""
        return number_history(self.kept, self.depths, self.block_rows, self.chunk_rows, self.broadcast_rows)

    @cached_property
    def events(self) -> DataFrame:
        return self.history.where(is_event("target_lag1")).withColumn("split", split_column(self.cutoff))

    @cached_property
    def event_table(self) -> DataFrame:
        """One row per event: keys, split, the 42 model features, log label, target and the previous kept target."""
        ev = with_padded(self.events, {"var1": STAT_DEPTH, "log_target": 15})
        v1_pad = padded_cols("var1", STAT_DEPTH)
        lt_pad = padded_cols("log_target", 15)
        lv1 = log1p_guarded("var1")
        cols = [
            *[F.col(c) for c in EVENT_KEYS],
            F.col("split"),
            F.col("var1"),
            *[v1_pad[k - 1].alias(f"var1_{k}") for k in range(1, 6)],
            row_min(v1_pad).alias("var1_min"),
            *[lt_pad[k - 1].alias(f"log_target_{k}") for k in range(1, 16)],
            row_min(lt_pad[:STAT_DEPTH]).alias("log_target_min"),
            lag_median("log_target"),
            F.col("var2"),
            F.col("var3"),
            log1p_guarded("var20").alias("log_var20"),
            *month_flag_columns("reading_date"),
            safe_div(F.col("var1"), F.col("var1_lag1")).alias("var1_over_1"),
            safe_div(F.col("var1"), row_min(v1_pad)).alias("var1_over_min"),
            safe_div(lv1, F.col("log_var1_lag1")).alias("log_var1_over_1"),
            log1p_guarded("target").alias("log_label"),
            F.col("target"),
            F.col("target_lag1"),
        ]
        return ev.select(*cols)

    @cached_property
    def features(self) -> DataFrame:
        """One row per event with its 42 model features and log label."""
        return self.event_table.drop("target", "target_lag1")

    @cached_property
    def feature_matrix(self) -> DataFrame:
        return assemble_features(self.event_table)

    def as_of(self, cutoff: str, until: str) -> FeatureJob:
        """The job as it would have run at ``cutoff``, over rows dated before ``until``.

        From the cutoff on, outputs on the restarts to forecast are hidden: they read 0, as in a scoring panel.
        """
        hidden = (F.col(DATE) >= F.lit(cutoff).cast("date")) & (F.col(FLAG) == 1) & (F.col(KIND) == EVENT_KIND)

        def view(panel: DataFrame) -> DataFrame:
            return panel.where(F.col(DATE) < F.lit(until).cast("date")).withColumn(TARGET, F.when(hidden, 0.0).otherwise(F.col(TARGET)))

        tables = PanelTables(view(self.repaired), view(self.tables.score), self.tables.fixes)
        return replace(self, tables=tables, cutoff=cutoff, repair=False)


def assemble_features(features: DataFrame) -> DataFrame:
    """The 42 features as one ordered ``array<double>``, the label and the fit flag.

    ``label`` is the log label for 'train' rows and NULL for 'test'.
    ``complete`` marks rows a model may use: all 42 features present and, for
    'train', a label.
    """
    arr = F.array(*[F.col(c).cast("double") for c in FEATURES])
    all_present = F.lit(True)
    for c in FEATURES:
        all_present = all_present & F.col(c).isNotNull()
    label = F.when(F.col("split") == "train", F.col("log_label"))
    complete = all_present & ((F.col("split") == "test") | F.col("log_label").isNotNull())
    return features.select(
        *EVENT_KEYS,
        "split",
        arr.alias("features"),
        label.cast("double").alias("label"),
        complete.alias("complete"),
        F.col("log_label"),
        F.col("target"),
        F.col("target_lag1"),
    )
