"""Named queries: functions that take a SparkSession and a source table directory and return a DataFrame.

Queries that publish tables write them under ``output_dir``, which defaults to a new directory in the cluster's shared
scratch storage. A query's ``<NAME>_SQL`` constant holds the equivalent DuckDB SQL; the tests compare the two results.
"""
