"""DataFrame -> DataFrame operators: cleaning, deduplication, windows, dimensions, joins, KPIs."""
