"""Predefined queries: functions of `(spark, data_dir)` that return a DataFrame.

Each query reads the input tables in `data_dir` and runs all of its upstream steps. Queries that
write tables use a new warehouse in the session's shared directory. To reuse one warehouse across
runs, call `matchsieve.jobs` and `matchsieve.streaming` directly.
"""
