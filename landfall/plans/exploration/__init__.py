"""Exploratory queries on the raw data: codes, counts and sorted listings."""
