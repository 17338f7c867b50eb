"""Landfall: a PySpark data lake of border arrivals, and the analyses that run on it."""

__version__ = "0.1.0"
