"""The analyses, each a function from input DataFrames to a result DataFrame.

Modules that state a result exactly also carry reference SQL (DuckDB dialect,
over tables registered under their own names) as ``*_SQL`` constants, which the
tests run against the same tables.
"""
