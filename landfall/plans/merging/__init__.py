"""Merge feed messages, revisions and new reference data editions into existing tables."""
