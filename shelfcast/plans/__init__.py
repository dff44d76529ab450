"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

Dates, limits and settings are keyword arguments. Jobs that persist data take ``work_dir``: given
the directory of an earlier run they resume from it, and otherwise they start in a new directory
under ``spark.checkpoint.dir``.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL queries for the tests.
"""
