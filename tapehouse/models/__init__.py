"""Warehouse models: staging relations, the star schema and the four marts."""
