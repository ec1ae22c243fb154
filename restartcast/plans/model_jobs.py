"""Model queries: scalers, folds, the five base models, validation, averaging and stacking.

Each function takes ``(spark, folder)``.  Complete training events (all 42
features and a label) are checkpointed once per folder so the many passes of
iterative solvers re-read a small materialised table instead of recomputing
the feature job.  Fitted models are memoised per session and folder, so the
queries of one run (leaderboard, stack, forecast) share their fits, until a
table in the folder is written anew.
"""

from __future__ import annotations

import json
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restartcast.ml import ensembles as E
from restartcast.ml.boosting import BoostParams
from restartcast.ml.folds import kfold_contiguous, kfold_shuffled
from restartcast.ml.metrics import mape
from restartcast.ml.models import D, ElasticNet, Huber, KernelRidge, Lasso, coefficient_rows
from restartcast.ml.scaling import fit_approx_robust_scaler, fit_robust_scalers
from restartcast.plans.panel_jobs import feature_job
from restartcast.schema import FEATURES
from restartcast.session import output_folder, reliable_checkpoint
from restartcast.sources.csv_sink import read_prediction_csv, write_prediction_csv
from restartcast.sources.panel import tables_version

KEYS = ["source", "line_no", "unit_id", "reading_date"]
ROW_KEY = ["source", "line_no"]
K = 5
OUTER_SEED = 156
_MEMO: dict = {}


def memo(spark: SparkSession, folder: str, name: str, build):
    key, version = (id(spark), folder, name), tables_version(spark, folder)
    if key not in _MEMO or _MEMO[key][0] != version:
        _MEMO[key] = version, build()
    return _MEMO[key][1]


def boost_params() -> BoostParams:
    """The boosting settings of the base model: 1000 trees of 3 leaves at rate 0.01."""
    return BoostParams()


def scored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every event of feature_matrix with its keys, split, features, label and target."""
    return feature_job(spark, folder).feature_matrix


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Complete 'train' events, checkpointed once: keys, features, label, target."""

    def build():
        fm = scored_rows(spark, folder)
        t = fm.where(F.col("complete") & (F.col("split") == "train")).select(*KEYS, "features", "label", "target")
        return reliable_checkpoint(t)

    return memo(spark, folder, "train", build)


def complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    def build():
        fm = scored_rows(spark, folder)
        return reliable_checkpoint(fm.where("complete").select(*KEYS, "split", "features", "label", "target"))

    return memo(spark, folder, "complete", build)


def left_out_count(spark: SparkSession, folder: str) -> int:
    """Training events left out of fitting for NULL features or label."""
    fm = scored_rows(spark, folder)
    return fm.where((F.col("split") == "train") & ~F.col("complete")).count()


# ---------------------------------------------------------------- scalers and folds


def robust_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Median and IQR of each feature over complete training events (exact percentiles)."""
    sc = fit_robust_scalers(training_rows(spark, folder), D)[None]
    rows = [(FEATURES[i], i + 1, float(sc.center[i]), float(sc.scale[i])) for i in range(D)]
    return spark.createDataFrame(rows, "feature string, position int, center double, scale double")


def approx_robust_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Robust scaler from approximate quartiles (rank error within 0.001 n)."""
    sc, q25, q75 = fit_approx_robust_scaler(training_rows(spark, folder), D, accuracy=10000)
    rows = [(FEATURES[i], i + 1, float(sc.center[i]), float(sc.scale[i]), float(q25[i]), float(q75[i])) for i in range(D)]
    return spark.createDataFrame(rows, "feature string, position int, center double, scale double, q25 double, q75 double")


def scaled_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Every event's features scaled by the scaler fitted on complete training events."""
    sc = fit_robust_scalers(training_rows(spark, folder), D)[None]
    center = F.array(*[F.lit(float(v)) for v in sc.center])
    scale = F.array(*[F.lit(float(v)) for v in sc.scale])
    fm = scored_rows(spark, folder)
    scaled = F.transform("features", lambda x, i: (x - F.get(center, i)) / F.get(scale, i))
    return fm.select(*KEYS, "split", scaled.alias("features"))


def contiguous_folds(spark: SparkSession, folder: str) -> DataFrame:
    return memo(spark, folder, "cfolds", lambda: reliable_checkpoint(kfold_contiguous(training_rows(spark, folder), K)))


def shuffled_folds(spark: SparkSession, folder: str) -> DataFrame:
    return memo(
        spark, folder, "sfolds", lambda: reliable_checkpoint(kfold_shuffled(training_rows(spark, folder), K, OUTER_SEED))
    )


def kfold_contiguous_query(spark: SparkSession, folder: str) -> DataFrame:
    """Five contiguous folds over complete training events in unit and date order."""
    return contiguous_folds(spark, folder).select(*KEYS, "fold")


def kfold_shuffled_query(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded (156) balanced random folds over complete training events."""
    return shuffled_folds(spark, folder).select(*KEYS, "fold")


# ---------------------------------------------------------------- single fits on all training rows

_ALL = 200


def _all_rows(spark, folder) -> DataFrame:
    return training_rows(spark, folder).withColumn("sets", F.array(F.lit(_ALL)))


def _fit_all(spark, folder, model):
    """Model fitted on all complete training events."""

    def build():
        return E.fit_groups(_all_rows(spark, folder), [_ALL], [model])

    return memo(spark, folder, f"all:{model.name}", build)


def _coefficients(spark, folder, model) -> DataFrame:
    fitted = _fit_all(spark, folder, model).fitted[model.name]
    return spark.createDataFrame(coefficient_rows(fitted, _ALL, FEATURES), "term string, coefficient double")


def lasso_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Lasso (alpha 0.0005) coefficients on robust-scaled features."""
    return _coefficients(spark, folder, Lasso(alpha=0.0005))


def elastic_net_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic net (alpha 0.0005, L1 ratio 0.99) coefficients on robust-scaled features."""
    return _coefficients(spark, folder, ElasticNet(alpha=0.0005, l1_ratio=0.99))


def huber_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Huber (threshold 0.1, alpha 0.05) coefficients on robust-scaled features."""
    return _coefficients(spark, folder, Huber(alpha=0.05, epsilon=0.1))


def _predict_all(spark, folder, model) -> DataFrame:
    fits = _fit_all(spark, folder, model)
    rows = complete_rows(spark, folder).withColumn("group", F.lit(_ALL))
    pred = fits.predict(model.name, model, rows, "group")
    return rows.select(*KEYS, "split", pred.alias("prediction"))


def kernel_ridge_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Log predictions of degree-2 kernel ridge (coef0 2.5, alpha 60) for every complete event."""
    return _predict_all(spark, folder, KernelRidge(alpha=60.0, coef0=2.5))


def boosted_trees_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Log predictions of boosted trees fitted on all complete training events."""
    return _predict_all(spark, folder, E.BoostedTrees(boost_params()))


def average_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """The five base models' log predictions and their unweighted mean for every complete event."""
    out = complete_rows(spark, folder).withColumn("group", F.lit(_ALL))
    for model in E.base_models(boost_params()):
        out = E.predict_groups(_fit_all(spark, folder, model), [model], out)
    names = ["lasso", "elastic_net", "kernel_ridge", "huber", "boosted_trees"]
    return out.select(*KEYS, *names, E.mean_of(names).alias("prediction"))


def importance_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Split counts and gain shares per feature of boosted trees fitted on all training events."""
    fits = _fit_all(spark, folder, E.BoostedTrees(boost_params()))
    splits, gains = fits.fitted["boosted_trees"].importance(fits.groups.index(_ALL), D)
    total = gains.sum()
    share = 100.0 * gains / total if total > 0 else np.zeros(D)
    order = sorted(range(D), key=lambda j: (-splits[j], FEATURES[j]))
    rank = {j: r + 1 for r, j in enumerate(order)}
    rows = [(FEATURES[j], rank[j], int(splits[j]), float(share[j])) for j in range(D)]
    return spark.createDataFrame(rows, "feature string, rank int, split bigint, gain double")


# ---------------------------------------------------------------- cross-validation


def _cv_fits(spark, folder, models, tag):
    def build():
        tr = contiguous_folds(spark, folder).withColumn("sets", E.cv_sets("fold", K))
        return E.fit_groups(tr, list(range(K)), models)

    return memo(spark, folder, f"cv:{tag}", build)


def _cv_predictions(spark, folder, models, tag) -> DataFrame:
    fits = _cv_fits(spark, folder, models, tag)
    held = contiguous_folds(spark, folder).withColumn("group", F.col("fold"))
    return E.predict_groups(fits, models, held)


def _cv_mape_of(spark, folder, model, name) -> DataFrame:
    pred = _cv_predictions(spark, folder, [model], model.name)
    out = pred.withColumn("p", F.expm1(F.col(model.name)))
    return mape(out, "target", "p").select(F.lit(name).alias("model"), "mape", "n_used", "n_zero", "n_null")


def cv_mape(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated MAPE of the lasso on five contiguous folds."""
    return _cv_mape_of(spark, folder, Lasso(alpha=0.0005), "lasso")


def elastic_net_cv_mape(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated MAPE of the elastic net on five contiguous folds."""
    return _cv_mape_of(spark, folder, ElasticNet(alpha=0.0005, l1_ratio=0.99), "elastic_net")


def huber_cv_mape(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated MAPE of the Huber model on five contiguous folds."""
    return _cv_mape_of(spark, folder, Huber(alpha=0.05, epsilon=0.1), "huber")


def boosted_trees_cv_mape(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated MAPE of the boosted trees on five contiguous folds, with all their trees."""
    return _cv_mape_of(spark, folder, E.BoostedTrees(boost_params()), "boosted_trees")


def kernel_ridge_cv_mape(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated MAPE of the unscaled kernel ridge base model."""
    return _cv_mape_of(spark, folder, KernelRidge(alpha=60.0, coef0=2.5), "kernel_ridge")


def scaled_kernel_ridge_cv_mape(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated MAPE of kernel ridge on robust-scaled features (coef0 30000, alpha 50000)."""
    model = KernelRidge(alpha=50000.0, coef0=30000.0, scaled=True, name="scaled_kernel_ridge")
    return _cv_mape_of(spark, folder, model, "scaled_kernel_ridge")


# ---------------------------------------------------------------- stacking

_FINAL_SCOPE = 9


def _scope_sets(scope_inner: DataFrame) -> DataFrame:
    """Per training row, the stack groups (scope * 10 + inner fold) whose training set holds it."""
    gs = F.transform(
        F.filter(F.array(*[F.lit(i) for i in range(K)]), lambda i: i != F.col("inner")),
        lambda i: F.col("scope") * 10 + i,
    )
    return scope_inner.select(*ROW_KEY, gs.alias("gs")).groupBy(*ROW_KEY).agg(F.flatten(F.collect_list("gs")).alias("sets"))


def _stack_layout(spark, folder, nested: bool) -> DataFrame:
    """(row key, scope, inner fold): the final stack uses one scope; the nested one a scope per outer fold."""
    if not nested:
        sf = shuffled_folds(spark, folder)
        return sf.select(*ROW_KEY, F.lit(_FINAL_SCOPE).alias("scope"), F.col("fold").alias("inner"))
    cf = contiguous_folds(spark, folder)
    parts = []
    for o in range(K):
        inner = kfold_shuffled(cf.where(F.col("fold") != o), K, OUTER_SEED)
        parts.append(inner.select(*ROW_KEY, F.lit(o).alias("scope"), F.col("fold").alias("inner")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return reliable_checkpoint(out)


def fold_groups(scopes: list[int]) -> list[int]:
    return [s * 10 + i for s in scopes for i in range(K)]


def joint_rows(spark, folder):
    """Training events with the ``sets`` of every base-model group a run needs, and the groups.

    Groups: nested stack (outer fold o, inner fold i: o*10 + i), final stack
    (90..94), contiguous cross-validation (100..104) and all training events
    (200).  Returns ``(rows, groups, [nested layout, final layout])``.
    """

    def build():
        train = training_rows(spark, folder)
        layouts = [_stack_layout(spark, folder, True), _stack_layout(spark, folder, False)]
        sets = _scope_sets(layouts[0]).unionByName(_scope_sets(layouts[1]))
        cvs = contiguous_folds(spark, folder).select(
            *ROW_KEY, F.transform(E.cv_sets("fold", K), lambda g: g + 100).alias("sets")
        )
        every = train.select(*ROW_KEY, F.array(F.lit(_ALL)).alias("sets"))
        sets = sets.unionByName(cvs).unionByName(every)
        sets = sets.groupBy(*ROW_KEY).agg(F.flatten(F.collect_list("sets")).alias("sets"))
        groups = fold_groups(list(range(K))) + fold_groups([_FINAL_SCOPE]) + [100 + f for f in range(K)] + [_ALL]
        return reliable_checkpoint(train.join(sets, ROW_KEY)), groups, layouts

    return memo(spark, folder, "joint_rows", build)


def joint_fits(spark, folder):
    """One fit of every group of ``joint_rows``, in passes shared by all groups.

    Returns ``(models, fits, [nested layout, final layout])``.
    """

    def build():
        models = E.base_models(boost_params())
        rows, groups, layouts = joint_rows(spark, folder)
        return models, E.fit_groups(rows, groups, models), layouts

    return memo(spark, folder, "joint", build)


def held_out_predictions(spark, folder, models, fits, layout: DataFrame) -> DataFrame:
    rows = training_rows(spark, folder).join(layout, ROW_KEY).withColumn("group", F.col("scope") * 10 + F.col("inner"))
    return E.predict_groups(fits, models, rows)


def fit_meta(oof: DataFrame, scopes: list[int], names: list[str] = E.META_ORDER):
    """The meta model of each scope's stack, fitted on held-out predictions in the order of ``names``."""
    meta = E.meta_model()
    rows = oof.select(
        *ROW_KEY, F.col("scope").alias("group"), F.array(*[F.col(c) for c in names]).alias("features"), "label"
    )
    return meta, meta.fit(rows, scopes, d=len(names))


def mean_predictions(fits, models, rows: DataFrame) -> DataFrame:
    """Per row and scope: each base model's mean log prediction over the scope's fold models."""
    ex = rows.withColumn("inner", F.explode(F.array(*[F.lit(i) for i in range(K)]))).withColumn(
        "group", F.col("scope") * 10 + F.col("inner")
    )
    pred = E.predict_groups(fits, models, ex)
    return pred.groupBy(*ROW_KEY, "scope").agg(*[F.avg(m.name).alias(m.name) for m in models])


def stack_predictions(meta, meta_fitted, meta_rows: DataFrame, names: list[str] = E.META_ORDER) -> DataFrame:
    mr = meta_rows.withColumn("features", F.array(*[F.col(c) for c in names]))
    return mr.withColumn("prediction", meta.predict(meta_fitted, mr, "scope", d=len(names)))


def _final_stack(spark, folder):
    def build():
        models, fits, layouts = joint_fits(spark, folder)
        layout = layouts[1]
        oof = reliable_checkpoint(held_out_predictions(spark, folder, models, fits, layout))
        meta, mf = fit_meta(oof, [_FINAL_SCOPE])
        return models, fits, layout, oof, meta, mf

    return memo(spark, folder, "final_stack", build)


def oof_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out log predictions of each base model over the seeded shuffled folds."""
    models, fits, layout, oof, meta, mf = _final_stack(spark, folder)
    parts = [
        oof.select(F.lit(m.name).alias("model"), "source", "line_no", F.col("inner").alias("fold"), F.col(m.name).alias("prediction"))
        for m in models
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _scoring_meta(spark, folder):
    def build():
        models, fits, layout, oof, meta, mf = _final_stack(spark, folder)
        rows = complete_rows(spark, folder).withColumn("scope", F.lit(_FINAL_SCOPE))
        mfeat = mean_predictions(fits, models, rows.select(*ROW_KEY, "scope", "features"))
        return reliable_checkpoint(rows.drop("features").join(mfeat, [*ROW_KEY, "scope"]))

    return memo(spark, folder, "scoring_meta", build)


def stack_meta_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per complete event and base model: the mean log prediction of the model's five fold fits."""
    mfeat = _scoring_meta(spark, folder)
    parts = [mfeat.select(*KEYS, F.lit(n).alias("model"), F.col(n).alias("meta_feature")) for n in E.META_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stacked_scores(spark, folder) -> DataFrame:
    models, fits, layout, oof, meta, mf = _final_stack(spark, folder)
    return stack_predictions(meta, mf, _scoring_meta(spark, folder))


def stacked_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Log predictions of the stack (kernel ridge on out-of-fold base predictions) for every complete event."""
    return _stacked_scores(spark, folder).select(*KEYS, "split", "prediction")


def in_sample_mape(spark: SparkSession, folder: str) -> DataFrame:
    """MAPE of the stack on the training events it was fitted on (in-sample)."""
    s = _stacked_scores(spark, folder).where(F.col("split") == "train").withColumn("p", F.expm1("prediction"))
    return mape(s, "target", "p").select(F.lit("stacked").alias("model"), "mape", "n_used", "n_zero", "n_null")


def stacked_fit_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of every test event: exp(stack log prediction) - 1, NULL for incomplete rows."""
    scores = _stacked_scores(spark, folder).select(*ROW_KEY, F.expm1("prediction").alias("prediction"))
    tests = scored_rows(spark, folder).where(F.col("split") == "test").select(*KEYS)
    return tests.join(scores, ROW_KEY, "left").select(*KEYS, "prediction")


def nested_predictions(spark, folder, models=None, fits=None) -> DataFrame:
    """Held-out log predictions of the stack in each contiguous fold, from inner folds of the other four.

    The stack has the five base models, or ``models`` with their fits of the groups of ``joint_rows``.
    """
    nested = joint_rows(spark, folder)[2][0]
    if models is None:
        models, fits, _ = joint_fits(spark, folder)
    names = E.META_ORDER + [m.name for m in models if m.name not in E.META_ORDER]
    oof = held_out_predictions(spark, folder, models, fits, nested)
    meta, mf = fit_meta(oof, list(range(K)), names)
    held = contiguous_folds(spark, folder).select(*ROW_KEY, "features", "target", F.col("fold").alias("scope"))
    mfeat = mean_predictions(fits, models, held.select(*ROW_KEY, "scope", "features"))
    return stack_predictions(meta, mf, held.drop("features").join(mfeat, [*ROW_KEY, "scope"]), names)


def stacked_nested_cv_mape(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated MAPE of the whole stack, folds within folds."""
    p = nested_predictions(spark, folder).withColumn("p", F.expm1("prediction"))
    return mape(p, "target", "p").select(F.lit("stacked").alias("model"), "mape", "n_used", "n_zero", "n_null")


def _leaderboard(spark, folder) -> DataFrame:
    models, fits, _ = joint_fits(spark, folder)
    held = contiguous_folds(spark, folder).withColumn("group", F.col("fold") + 100)
    cv = E.predict_groups(fits, models, held)
    names = [m.name for m in models]
    cv = cv.withColumn("averaged", E.mean_of(names))
    parts = [
        mape(cv.withColumn("p", F.expm1(F.col(n))), "target", "p").select(F.lit(n).alias("model"), "mape", "n_used", "n_zero", "n_null")
        for n in [*names, "averaged"]
    ]
    nested = nested_predictions(spark, folder).withColumn("p", F.expm1("prediction"))
    parts.append(mape(nested, "target", "p").select(F.lit("stacked").alias("model"), "mape", "n_used", "n_zero", "n_null"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rows = sorted(out.collect(), key=lambda r: (float("inf") if r["mape"] is None else r["mape"], r["model"]))
    data = [(r["model"], r["mape"], r["n_used"], r["n_zero"], r["n_null"], i + 1) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "model string, mape double, n_used bigint, n_zero bigint, n_null bigint, rank int")


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated MAPE of the five base models, their average and the stack, ranked."""
    return _leaderboard(spark, folder)


# ---------------------------------------------------------------- output


def prediction_file_write(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write ``Id,target`` for every test event and return the file read back."""
    out = out or output_folder(spark, "predictions")
    write_prediction_csv(stacked_fit_and_score(spark, folder), out)
    return read_prediction_csv(spark, out)


def restart_output_forecast(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole job: panels and fixes in; feature table, validation scores and forecast file out."""
    out = out or output_folder(spark, "forecast")
    job = feature_job(spark, folder)
    job.features.write.mode("overwrite").parquet(os.path.join(out, "event_features"))
    board = _leaderboard(spark, folder)
    insample = in_sample_mape(spark, folder)
    report = {
        "cv_mape": {r["model"]: r["mape"] for r in board.collect()},
        "in_sample_mape": insample.collect()[0]["mape"],
        "train_rows_left_out": left_out_count(spark, folder),
    }
    spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1).write.mode("overwrite").text(
        os.path.join(out, "report")
    )
    pred_dir = os.path.join(out, "predictions")
    write_prediction_csv(stacked_fit_and_score(spark, folder), pred_dir)
    return read_prediction_csv(spark, pred_dir)


# ---------------------------------------------------------------- boosting curves and early stopping

EARLY_MAX_TREES = 2000
EARLY_PATIENCE = 100


def _early_stopping_fit(spark, folder):
    """Boosting per shuffled fold, up to 2000 trees, stopped after 100 rounds without a better held-out loss.

    All five fold models share the histogram passes; ``valid[m]`` marks fold
    m's held-out rows, whose squared log error is tracked after every tree.
    """

    def build():
        from dataclasses import replace

        from restartcast.ml.boosting import boost

        rows = shuffled_folds(spark, folder)
        member = F.array(*[F.col("fold") != f for f in range(K)])
        valid = F.array(*[F.col("fold") == f for f in range(K)])
        data = rows.select(*ROW_KEY, "features", "label", member.alias("member"), valid.alias("valid"))
        params = replace(boost_params(), n_trees=EARLY_MAX_TREES, early_stopping_rounds=EARLY_PATIENCE)
        return boost(data, ROW_KEY, K, params, d=D, valid="valid")

    return memo(spark, folder, "early", build)


def boost_early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Per shuffled fold: chosen tree count, held-out loss there, held-out MAPE and MAPE over all training rows."""
    from restartcast.ml.boosting import boost_predict

    res = _early_stopping_fit(spark, folder)
    rows = shuffled_folds(spark, folder).select(*ROW_KEY, "features", "target", "fold")
    ex = rows.withColumn("model", F.explode(F.array(*[F.lit(f) for f in range(K)])))
    pred = ex.withColumn("p", F.expm1(boost_predict(res, "model")))
    valid = mape(pred.where(F.col("fold") == F.col("model")), "target", "p", by=["model"]).select(
        F.col("model").alias("fold"), F.col("mape").alias("valid_mape")
    )
    every = mape(pred, "target", "p", by=["model"]).select(F.col("model").alias("fold"), F.col("mape").alias("all_mape"))
    best = [
        (f, int(res.best_round[f]), float(res.valid_l2[int(res.best_round[f]) - 1][f]) if res.best_round[f] > 0 else None)
        for f in range(K)
    ]
    head = spark.createDataFrame(best, "fold int, best_round int, valid_l2 double")
    return head.join(valid, "fold", "left").join(every, "fold", "left").select(
        "fold", "best_round", "valid_l2", "valid_mape", "all_mape"
    )


def learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Training and held-out mean squared log error after each tree, per shuffled fold."""
    res = _early_stopping_fit(spark, folder)
    out = []
    for f in range(K):
        for r in range(1, res.n_rounds(f) + 1):
            tl2, vl2 = res.train_l2[r - 1][f], res.valid_l2[r - 1][f]
            out.append((f, r, "train", None if np.isnan(tl2) else float(tl2)))
            out.append((f, r, "valid", None if np.isnan(vl2) else float(vl2)))
    return spark.createDataFrame(out, "fold int, round int, split string, l2 double")


# ---------------------------------------------------------------- kernel ridge grid search

GRID_COEF0 = [10, 100, 150, 200, 300, 400, 500, 600, 800, 1000, 1200, 1400, 1600, 1800, 2000, 2500, 3000, 3500, 4000, 5000, 10000, 20000, 30000]
GRID_ALPHA = [10, 100, 200, 300, 1000, 1500, 2000, 2500, 3000, 4000, 5000, 6000, 7000, 8000, 9000, 10000, 15000, 20000, 25000, 30000, 40000, 50000]


def kernel_ridge_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Mean held-out R^2 over contiguous folds of scaled polynomial kernel ridge for every (coef0, alpha).

    The feature map of ``(z.v / d + c)^2`` is ``D(c) q(z)`` with ``q = [1, z,
    z^2, z_i z_j]`` and a diagonal ``D(c)``, so one Spark pass of moments of
    ``q`` per fold (training rows and held-out rows, each scaled by the
    scaler refitted on that fold's training rows) serves every coef0; each
    alpha is then one eigen-solve on the driver at fixed size.
    """
    from restartcast.ml.gram import grouped_moments, poly_design
    from restartcast.ml.scaling import fit_robust_scalers

    folds = contiguous_folds(spark, folder)
    ex = folds.select("features", "label", F.explode(F.array(*[F.lit(f) for f in range(K)])).alias("t"), "fold")
    train_sets = ex.where(F.col("fold") != F.col("t"))
    scalers = fit_robust_scalers(train_sets.select(F.col("t").alias("group"), "features"), D, group="group")
    # group 2t: fold t's training rows; 2t + 1: its held-out rows.
    grouped = ex.select(
        (F.col("t") * 2 + (F.col("fold") == F.col("t")).cast("int")).alias("group"), "features", "label"
    )
    designs = {}
    for t in range(K):
        q = poly_design(scalers.get(t), D, 1.0)
        designs[2 * t] = designs[2 * t + 1] = q
    moments = grouped_moments(grouped, "group", designs, D)
    q = designs[0]
    width = q.width
    lin = slice(1, 1 + D)
    # p(c = 1) = [1, sqrt(2g) z, g z^2, sqrt(2) g z_i z_j]; base turns it into q.
    base = np.ones(width)
    base[lin] = 1.0 / np.sqrt(2.0 * q.g)
    base[1 + D : 1 + 2 * D] = 1.0 / q.g
    base[1 + 2 * D :] = 1.0 / (np.sqrt(2.0) * q.g)
    r2 = np.zeros((len(GRID_COEF0), len(GRID_ALPHA), K))
    for t in range(K):
        if 2 * t not in moments or 2 * t + 1 not in moments:
            r2[:, :, t] = np.nan
            continue
        G, b, _, _ = moments[2 * t]
        Gh, bh, yyh, nh = moments[2 * t + 1]
        # moments of q = base * p(c = 1)
        Gq, bq = G * np.outer(base, base), b * base
        Ghq, bhq = Gh * np.outer(base, base), bh * base
        sy = bhq[0]
        sst = yyh - sy * sy / nh
        for i, c in enumerate(GRID_COEF0):
            dc = np.ones(width)
            dc[0] = c
            dc[lin] = np.sqrt(2.0 * q.g * c)
            dc[1 + D : 1 + 2 * D] = q.g
            dc[1 + 2 * D :] = np.sqrt(2.0) * q.g
            A = Gq * np.outer(dc, dc)
            rhs = bq * dc
            evals, evecs = np.linalg.eigh(A)
            proj = evecs.T @ rhs
            Ah = Ghq * np.outer(dc, dc)
            bhc = bhq * dc
            for j, alpha in enumerate(GRID_ALPHA):
                w = evecs @ (proj / (evals + alpha))
                sse = yyh - 2.0 * w @ bhc + w @ Ah @ w
                r2[i, j, t] = 1.0 - sse / sst if sst > 0 else np.nan
    mean = r2.mean(axis=2)
    order = sorted(
        ((i, j) for i in range(len(GRID_COEF0)) for j in range(len(GRID_ALPHA)) if not np.isnan(mean[i, j])),
        key=lambda ij: (-mean[ij], GRID_ALPHA[ij[1]], GRID_COEF0[ij[0]]),
    )
    best = order[0] if order else None
    rows = [
        (float(c), float(a), None if np.isnan(mean[i, j]) else float(mean[i, j]), (i, j) == best)
        for i, c in enumerate(GRID_COEF0)
        for j, a in enumerate(GRID_ALPHA)
    ]
    return spark.createDataFrame(rows, "coef0 double, alpha double, mean_r2 double, is_best boolean")
