"""Predefined jobs and reports over a directory of input tables.

Every public function takes a SparkSession and the directory, and returns a DataFrame. Queries that
write use a new scratch workspace and never modify the inputs, so they also serve as dry runs of the
production jobs on a snapshot. The ``sql`` directory holds DuckDB reference implementations of most
queries, which the tests compare against.
"""
