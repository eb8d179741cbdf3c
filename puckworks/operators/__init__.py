"""DataFrame operators: deduplication, filters, joins, aggregation, scoring, ranking, checks."""
