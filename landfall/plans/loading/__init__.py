"""Ingestion of deliveries into the lake, and table maintenance."""
