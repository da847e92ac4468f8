"""Predefined queries: functions that take `(spark, data_dir)` and run one report or job on a dataset directory.

Queries only pass tables and default settings to the operators, jobs and streams. Those that write data use
a new directory under `spark.checkpoint.dir` and never modify the dataset.

Each `*_sql` module provides an independent DuckDB SQL implementation of the same queries over the same tables.
"""
