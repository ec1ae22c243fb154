"""Small cases worked by hand: padded lags, repair and events, linear and kernel models, stacking inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from restartcast.functions.columns import padded, row_max, row_mean_var, row_median, row_min
from restartcast.ml import ensembles as E
from restartcast.ml.models import ElasticNet, KernelRidge, Lasso, coefficient_rows
from restartcast.operators.sequence import positions_and_lags
from restartcast.plans import model_jobs
from restartcast.plans.feature_store import FeatureStore
from restartcast.plans.features import FeatureJob
from restartcast.schema import FIXES_SCHEMA, PANEL_SCHEMA
from restartcast.sources.panel import PanelTables, ingest_panels, load_tables


@pytest.mark.parametrize("sizes", [{}, {"block_rows": 1, "chunk_rows": 4}])
def test_padded_lags_and_their_statistics(spark, sizes):
    rows = [(1, 1, 10.0), (1, 2, 20.0), (1, 3, None), (1, 4, 40.0), (1, 5, 50.0), (2, 1, 7.0)]
    df = spark.createDataFrame(rows, "entity long, seq long, x double")
    lagged = positions_and_lags(df, "entity", ["seq"], {"x": (F.col("x"), 3)}, **sizes)
    lags = padded([F.col(f"x_lag{k}") for k in (1, 2, 3)])
    mean, variance, _ = row_mean_var(lags)
    got = lagged.select("entity", "seq", *[c.alias(f"l{i}") for i, c in enumerate(lags)], row_min(lags), row_max(lags), mean, row_median(lags), variance)
    want = [
        (1, 1, *[None] * 8),
        (1, 2, 10, 10, 10, 10, 10, 10, 10, 0),
        (1, 3, 20, 10, 10, 10, 20, 40 / 3, 10, 100 / 3),
        (1, 4, None, 20, 10, 10, 20, 15, 15, 50),
        (1, 5, 40, 40, 20, 20, 40, 100 / 3, 40, 400 / 3),
        (2, 1, *[None] * 8),
    ]
    found = sorted(map(tuple, got.collect()), key=lambda r: r[:2])
    assert [[v if v is None else round(v, 6) for v in r] for r in found] == [[v if v is None else round(v, 6) for v in r] for r in want]


def panel(spark, rows):
    """Panel rows of (line, unit, date, var16, var27, var1, target); other columns are constant."""
    names = ("line_no", "unit_id", "reading_date", "var16", "var27", "var1", "target")
    full = [{f.name: None for f in PANEL_SCHEMA} | {"var2": 1.0, "var3": 1.0, "var20": 1} | dict(zip(names, r)) for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in PANEL_SCHEMA) for r in full], PANEL_SCHEMA)


def test_repair_downtime_events_and_split(spark):
    def december(day):
        return dt.date(2016, 12, day)

    train = panel(
        spark,
        [
            (1, 1, december(1), 0, 0, 4.0, 100.0),
            (2, 1, december(2), 0, 0, 2.0, 80.0),
            (3, 1, december(3), 0, 6, 0.0, 0.0),
            (4, 1, december(4), 1, 6, 0.0, 0.0),
            (5, 1, december(5), 0, 0, 8.0, 120.0),
            (6, 1, december(6), 0, 0, 6.0, 110.0),
            (7, 2, december(1), 1, 6, 5.0, 50.0),
            (8, 2, december(2), 1, 3, 5.0, 55.0),
        ],
    )
    score = panel(spark, [(1, 1, dt.date(2017, 1, 10), 1, 6, 3.0, 0.0), (2, 1, dt.date(2017, 2, 10), 1, 6, 9.0, 0.0)])
    fixes = spark.createDataFrame([(december(4), december(5), 1)], FIXES_SCHEMA)
    job = FeatureJob(PanelTables(train, score, fixes))
    assert job.kept.count() == 8
    lags = padded([F.col(f"target_lag{k}") for k in (1, 2, 3)])
    events = job.events.select("reading_date", "split", *lags, F.col("var1") / F.col("var1_lag1")).orderBy("reading_date")
    assert [tuple(r) for r in events.collect()] == [
        (december(5), "train", 80.0, 100.0, 100.0, 4.0),
        (dt.date(2017, 1, 10), "test", 110.0, 120.0, 80.0, 0.5),
        (dt.date(2017, 2, 10), "test", 0.0, 110.0, 120.0, 3.0),
    ]


def test_history_does_not_depend_on_block_and_chunk_sizes(spark, tiny):
    tables = load_tables(spark, tiny, fmt="parquet")
    whole, cut = FeatureJob(tables).history, FeatureJob(tables, block_rows=4, chunk_rows=20).history
    assert whole.count() == cut.count()
    assert whole.exceptAll(cut).isEmpty()


def test_penalised_lines(spark):
    rows = spark.createDataFrame([(0, [-1.0], 1.0), (0, [0.0], 2.0), (0, [1.0], 6.0)], "group int, features array<double>, label double")
    for model, slope in ((Lasso(alpha=0.5, scaled=False), 1.75), (ElasticNet(alpha=0.5, l1_ratio=0.5, scaled=False), 1.545455)):
        found = dict(coefficient_rows(model.fit(rows, [0], 1), 0, ["x"]))
        assert sorted(found.values()) == pytest.approx([slope, 3], abs=1e-6)


def test_kernel_ridge_of_two_points(spark):
    rows = spark.createDataFrame([(0, [0.0], 1.0), (0, [1.0], 2.0)], "group int, features array<double>, label double")
    model = KernelRidge(alpha=1.0, coef0=1.0)
    asked = spark.createDataFrame([(0, [0.0]), (0, [1.0]), (0, [2.0])], "group int, features array<double>")
    got = asked.select(F.element_at("features", 1).alias("x"), model.predict(model.fit(rows, [0], 1), asked, "group", 1).alias("p"))
    assert [r["p"] for r in got.orderBy("x").collect()] == pytest.approx([2 / 3, 5 / 3, 10 / 3])


def test_out_of_fold_and_scoring_inputs_of_a_mean_predictor(spark, monkeypatch):
    """So strong a penalty leaves the mean of the training rows."""
    monkeypatch.setattr(model_jobs, "K", 2)
    zeros = [0.0] * 41
    rows = [("train", i, fold, [float(i), *zeros], y) for i, (fold, y) in enumerate([(0, 1.0), (0, 2.0), (0, 3.0), (1, 4.0), (1, 10.0)])]
    train = spark.createDataFrame(rows, "source string, line_no long, fold int, features array<double>, label double")
    mean = Lasso(alpha=1e6, scaled=False)
    fits = E.fit_groups(train.withColumn("sets", E.cv_sets("fold", 2)), [0, 1], [mean])
    held = E.predict_groups(fits, [mean], train.withColumn("group", F.col("fold")))
    assert [r["lasso"] for r in held.orderBy("line_no").collect()] == pytest.approx([7, 7, 7, 2, 2])
    new = spark.createDataFrame([("score", 9, 0, [5.0, *zeros])], "source string, line_no long, scope int, features array<double>")
    assert model_jobs.mean_predictions(fits, [mean], new).first()["lasso"] == pytest.approx(4.5)


def test_deliveries_keep_the_feature_table_current(spark, tiny, tmp_path):
    tables = load_tables(spark, tiny, fmt="parquet")
    rows = ingest_panels(tables.train, tables.score)
    # Late rows: the first delivery lacks every third line of the training panel.
    first = (F.col("source") == "train") & (F.col("line_no") % 3 != 0)
    store = FeatureStore(spark, str(tmp_path / "store"), tables.fixes)
    assert store.events() is None
    assert store.apply(1, rows.where(first))
    early = FeatureJob(PanelTables(tables.train.where("line_no % 3 != 0"), tables.score.limit(0), tables.fixes)).features
    assert store.events().count() == early.count() and store.events().exceptAll(early).isEmpty()
    assert not store.apply(1, rows.where(first))
    assert FeatureStore(spark, str(tmp_path / "store"), tables.fixes).apply(2, rows.where(~first))
    want = FeatureJob(tables).features
    assert store.events().count() == want.count() and store.events().exceptAll(want).isEmpty()
    with pytest.raises(ValueError):
        store.apply(0, rows)
