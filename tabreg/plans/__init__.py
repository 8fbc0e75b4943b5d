"""The study's named queries: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``. SQL that states
a query's result, where one can, sits beside the query as a constant
ending in ``_SQL``; it runs on DuckDB over the same tables as views.
"""
