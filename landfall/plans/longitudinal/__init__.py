"""Yearly panel data for ports and cities, and estimates of how they are related."""
