"""Analytics, organized as one package per subject area.

In each package, the ``jobs`` module holds the entry points, which take a SparkSession and the data
directory. The other modules contain DataFrame transformations, and ``sql/`` holds the equivalent
SQL queries.
"""
