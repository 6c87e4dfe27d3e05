"""Reusable DataFrame operators: grouping, ranking, quantiles, joins, diffs, quality checks."""
