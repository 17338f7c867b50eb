"""Imputation and forecasting models."""
