"""Spark ML models trained on warehouse data. All models train on every eligible row.

Predictive models have three steps: feature engineering, training and scoring. Training returns a
``PipelineModel`` that can be saved and reloaded later to score new examples.
"""
