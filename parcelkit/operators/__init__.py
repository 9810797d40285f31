"""Reusable DataFrame operators: rows, joins, statistics, quantiles, repair,
encoding, clustering, models, evaluation, explanation and similarity."""
