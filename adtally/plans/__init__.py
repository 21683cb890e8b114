"""Standard report plans. Each takes a SparkSession and a warehouse folder and returns a DataFrame.

A plan only selects the tables and parameters for a library function. If its result can be expressed
in SQL, an adjacent ``<NAME>_SQL`` constant holds the equivalent DuckDB query, and the tests compare
the two.
"""
