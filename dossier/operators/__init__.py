"""DataFrame-to-DataFrame operators: records, filters, joins, aggregates."""
