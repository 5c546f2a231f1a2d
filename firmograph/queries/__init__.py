"""Predefined queries over a folder of Parquet tables.

Each query takes a SparkSession and the folder path and returns a DataFrame. Queries that run a job
write to a new folder under ``spark.checkpoint.dir`` and return the stored output. The ``sql``
folder has DuckDB reference implementations of most queries, which the tests compare against.
"""
