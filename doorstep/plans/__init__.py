"""Predefined queries: functions that take a SparkSession and an input directory and return a DataFrame.

Any output is written to new directories under ``spark.checkpoint.dir``; use ``doorstep.jobs`` to choose the paths.
Each module's ``<module>_sql`` companion holds DuckDB reference queries where possible, and the tests compare the two.
"""
