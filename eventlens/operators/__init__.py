"""Reusable DataFrame operators: ordering, windows, joins, routing and aggregates."""
