"""DataFrame -> DataFrame operators: typing, dedup, enrichment, series."""
