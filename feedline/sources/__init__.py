"""Readers: the feed table, dimensions, partitioned layer tables, CSV feeds,
workbooks and file listings."""
