"""Folds, scalers, metrics, distributed solvers, boosting, ensembles and validation."""
