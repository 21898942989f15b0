"""Imputation and forecasting models trained on the reporting table."""
