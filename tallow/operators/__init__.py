"""Reusable DataFrame operators: upserts, ranking, ordered lag, regression, metrics."""
