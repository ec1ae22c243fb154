"""An event feature table kept current as panel rows are delivered.

A delivery's rows are stored, the units it touches get their events anew from
all their rows delivered so far, and the events of other units stay as they
are.  That inserts new events, updates those whose history changed and removes
rows that are no event any more.

Each delivery writes new folders and is recorded last, by a single file.  A
delivery that was stopped before leaves the table as it was and can be applied
again; one that is recorded is not applied twice.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restartcast.plans.features import FeatureJob
from restartcast.schema import PANEL_COLUMNS, SCORE, TRAIN
from restartcast.sources.panel import PanelTables

_RECORD = "delivery bigint, rows string, events string"


class FeatureStore:
    """The stored table under ``root``, a folder that all machines share; ``fixes`` are the marker corrections."""

    def __init__(self, spark: SparkSession, root: str, fixes: DataFrame):
        self.spark, self.fixes = spark, fixes
        self.root = root
        self._record = os.path.join(root, "record")
        spark.createDataFrame([], _RECORD).write.mode("ignore").parquet(self._record)

    def _applied(self) -> list:
        """One record for each delivery applied, in their order."""
        return self.spark.read.schema(_RECORD).parquet(self._record).orderBy("delivery").collect()

    def events(self) -> DataFrame | None:
        """The table after the last delivery: columns of ``FeatureJob.features``; None before the first one."""
        applied = self._applied()
        return self.spark.read.parquet(applied[-1]["events"]) if applied else None

    def apply(self, delivery: int, rows: DataFrame) -> bool:
        """Merge panel rows (with their ``source``) as the delivery of this number; False if it had been applied.

        Deliveries come in the order of their numbers; one that comes before a recorded one raises ValueError.
        """
        applied = self._applied()
        if delivery in [r["delivery"] for r in applied]:
            return False
        if applied and delivery < applied[-1]["delivery"]:
            raise ValueError(f"delivery {delivery} comes after {applied[-1]['delivery']}")
        own, events = (os.path.join(self.root, kind, f"{delivery}-{uuid.uuid4().hex}") for kind in ("rows", "events"))
        rows.select("source", *PANEL_COLUMNS).write.parquet(own)
        touched = self.spark.read.parquet(own).select("unit_id").distinct()
        panel = self.spark.read.parquet(*[r["rows"] for r in applied], own).join(touched, "unit_id", "left_semi")
        train, score = (panel.where(F.col("source") == source).select(*PANEL_COLUMNS) for source in (TRAIN, SCORE))
        table = FeatureJob(PanelTables(train, score, self.fixes)).features
        if applied:
            others = self.spark.read.parquet(applied[-1]["events"]).join(touched, "unit_id", "left_anti")
            table = table.unionByName(others)
        table.write.parquet(events)
        self.spark.createDataFrame([(delivery, own, events)], _RECORD).coalesce(1).write.mode("append").parquet(self._record)
        return True
