"""What stops cost: every stop with the output lost, and how output recovers after each kind of maintenance.

Both queries first bring the panel down to one or a few rows per unit and day,
so that a unit with many readings a day weighs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restartcast.operators.percentiles import exact_percentiles
from restartcast.plans.panel_jobs import feature_job
from restartcast.schema import DATE, ENTITY, EVENT_KIND, FLAG, KIND, SCORE, TARGET

#: Days after a restart that the recovery curve covers.
RECOVERY_DAYS = 30


def _output() -> Column:
    """The output of a row, NULL where there was none."""
    return F.when(F.col(TARGET) > 0, F.col(TARGET))


def downtime_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Every stop of every unit: its length, kind of work, output before and after, and the output lost.

    A stop runs from its first to its last stopped day without a working day
    between them.  Restarts whose output is still to be forecast are working
    days.  The lost output is the last daily output before the stop for each of
    its days.
    """
    placeholder = (F.col("source") == SCORE) & (F.col(FLAG) == 1) & (F.col(KIND) == EVENT_KIND) & (F.col(TARGET) == 0)
    days = feature_job(spark, folder).panel.groupBy(ENTITY, DATE, KIND).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(TARGET).alias("known"),
        F.coalesce(F.max(placeholder | (F.col(TARGET) > 0)), F.lit(False)).alias("works"),
        F.sum(_output()).alias("total"),
        F.count(_output()).alias("outputs"),
    )
    day = Window.partitionBy(ENTITY, DATE)
    until = Window.partitionBy(ENTITY).orderBy(DATE).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    backwards = Window.partitionBy(ENTITY).orderBy(F.desc(DATE)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Dealt by unit once, the rows suit all windows and groups that follow.
    days = (
        days.repartition(ENTITY)
        .withColumns({"working": F.max("works").over(day), "known": F.sum("known").over(day), "output": F.sum("total").over(day) / F.sum("outputs").over(day)})
        .withColumns({"stop": F.count_if("working").over(until), "before": F.last("output", True).over(until), "after": F.last("output", True).over(backwards)})
    )
    by_kind = days.where(~F.col("working") & (F.col("known") > 0)).groupBy(ENTITY, "stop", KIND).agg(
        F.min(DATE).alias("first_day"), F.max(DATE).alias("last_day"), F.sum("n").alias("n"), F.max("before").alias("before"), F.max("after").alias("after")
    )
    n_days = F.datediff("last_day", "first_day") + 1
    return (
        by_kind.groupBy(ENTITY, "stop")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.max(F.when(F.col(KIND).isNotNull(), F.struct("n", (-F.col(KIND)).alias("lowest")))).alias("most"),
            F.max("before").alias("output_before"),
            F.max("after").alias("output_after"),
        )
        .select(
            ENTITY, "first_day", "last_day", n_days.alias("n_days"), (-F.col("most.lowest")).alias("kind"),
            "output_before", "output_after", (n_days * F.col("output_before")).alias("lost_output"),
        )
    )


def recovery_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Median output on each of the days after a restart, by kind of maintenance, as a share of the last output before the stop.

    A restart's days end before the unit's next restart.  Restarts without any
    earlier output are left out.
    """
    restarted = F.col(FLAG) == 1
    days = feature_job(spark, folder).panel.groupBy(ENTITY, DATE).agg(
        F.avg(_output()).alias("output"),
        F.coalesce(F.max(restarted), F.lit(False)).alias("restarts"),
        F.collect_set(F.when(restarted, F.col(KIND))).alias("kinds"),
    )
    unit = Window.partitionBy(ENTITY).orderBy(DATE)
    earlier = F.last("output", True).over(unit.rowsBetween(Window.unboundedPreceding, -1))
    latest = F.last(F.when(F.col("restarts"), F.struct(F.col(DATE).alias("since"), "kinds", "baseline")), True)
    ratios = (
        days.withColumn("baseline", earlier)
        .withColumn("restart", latest.over(unit.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .select(F.explode("restart.kinds").alias("kind"), F.datediff(DATE, "restart.since").alias("day"), (F.col("output") / F.col("restart.baseline")).alias("ratio"))
        .where(F.col("day").between(0, RECOVERY_DAYS) & F.col("ratio").isNotNull())
        .select("kind", "day", F.array("ratio").alias("ratio"), (F.col("kind") * (RECOVERY_DAYS + 1) + F.col("day")).alias("place_on_curve"))
    )
    counts = ratios.groupBy("place_on_curve", "kind", "day").agg(F.count(F.lit(1)).alias("n_restarts"))
    medians = exact_percentiles(ratios, "place_on_curve", "ratio", 1, [0.5])
    return counts.join(medians, "place_on_curve").select("kind", "day", "n_restarts", F.col("q")[0].alias("median_ratio"))
