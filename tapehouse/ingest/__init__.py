"""Ingestion of vendor prices, text feeds and archived data into the raw tables."""
