"""Predefined queries. Each takes `(spark, data_dir)` and returns a DataFrame.

A query reads the input tables in `data_dir` and applies an operator or job with the dates and locations in
`settings`. Jobs write to a new warehouse in the session's shared directory. Queries that can be expressed in plain
SQL have a DuckDB SQL file of the same name in their package, and the tests compare the two results.
"""
