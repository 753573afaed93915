"""Named queries. Each takes a SparkSession and an input table directory and returns a DataFrame.

Queries that write output use a new scratch directory and never modify their input. To write to
persistent locations, call :mod:`bayledger.jobs` or :mod:`bayledger.streaming` directly.
"""
