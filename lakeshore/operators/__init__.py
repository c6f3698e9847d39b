"""Reusable DataFrame operators: CDC, joins, windows, quality, history, layout."""
