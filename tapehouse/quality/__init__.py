"""Data-quality checks, freshness and reconciliations."""
