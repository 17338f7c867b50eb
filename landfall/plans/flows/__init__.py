"""Traveller time series: daily flows, length of stay, seasonality and dashboard metrics."""
