"""Ready-made jobs. Each takes ``(spark, data_dir)``, where ``data_dir`` holds the
survey tables as ``<name>.parquet``, and returns a DataFrame.

Jobs that write keep their tables in a fresh folder under ``spark.checkpoint.dir``
and return what they wrote, read back. Beside each job, an upper-case constant
holds SQL (DuckDB dialect, over views named after the tables) stating the same
result; the test suite compares the two.
"""
