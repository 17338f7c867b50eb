"""Data cleaning rules shared by all downstream jobs."""
