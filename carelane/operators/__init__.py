"""DataFrame operators: selections, joins, aggregates, windows, quality rules, model metrics."""
