"""feedline: Spark jobs that turn distributors' daily sales and stock reports
into analysis-ready tables.

Layers:
  feed    raw report lines as delivered (text cells, file path, arrival time)
  bronze  typed rows with file lineage, appended by brand folder and report date
  silver  one row per business key and report date (latest delivery wins)
  gold    silver enriched with market, calendar, product and customer attributes

Everything is expressed with the DataFrame API so Catalyst plans the work; Python
runs inside tasks only to decode or encode files (workbooks) and to move files.
"""

__version__ = "0.1.0"
