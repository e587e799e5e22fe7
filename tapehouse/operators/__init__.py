"""Generic DataFrame operators: upserts, skew handling, running aggregates, connected components."""
