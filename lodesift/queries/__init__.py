"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, data_dir)``.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL for the tests. Itemsets are
returned as comma-separated strings in ascending order.
"""
