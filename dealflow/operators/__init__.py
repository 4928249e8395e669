"""DataFrame operators: cleaning, filters, joins, quality, metrics and risks."""
