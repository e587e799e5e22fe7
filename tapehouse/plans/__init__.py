"""End-to-end pipelines: the quality-gated refresh, the daily run and the build-and-test run."""
