"""Forecasting a production unit's output on its first day back from maintenance.

The package repairs and filters daily unit readings, builds per-unit lag, history
and calendar features for restart events, profiles them, and trains, validates,
averages and stacks regression models.  Every pass over rows is a Spark
DataFrame job; only model coefficients and small summaries reach the driver.

Subpackages:

- ``sources``: reading the panels with a declared schema, writing forecasts.
- ``functions``: column expressions (guarded logarithms, ratios, row-wise
  statistics over lag columns, month flags).
- ``operators``: DataFrame -> DataFrame steps (marker repair, downtime removal,
  skew-safe per-unit positions and lags, event selection, audits).
- ``plans``: composed jobs (the event feature table, the forecast job).
- ``ml``: folds, scalers, metrics, distributed linear/kernel/Huber solvers,
  histogram boosting, ensembles and validation.
- ``streaming``: incremental maintenance of the feature table and scoring.
"""

__all__ = ["schema", "session"]
