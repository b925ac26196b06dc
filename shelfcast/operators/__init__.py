"""DataFrame operators: aggregations, joins, windows, validation and encodings."""
