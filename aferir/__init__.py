"""aferir: ingest, clean, profile and load periodic retail fuel-price surveys on Spark.

The package is organised by role:

* ``aferir.functions``  -- column expressions (tax-id digits, day-first dates,
  decimal-comma numbers, survey half-years).
* ``aferir.operators``  -- DataFrame -> DataFrame operators (selection, cleaning,
  profiling, quality checks, price analytics, station views, surrogate keys).
* ``aferir.sources``    -- reading published archives, manifests, ingest, typing.
* ``aferir.sinks``      -- Parquet, typed catalog tables and JDBC targets.
* ``aferir.plans``      -- ready-made jobs taking ``(spark, data_dir)``.
* ``aferir.streaming``  -- Structured Streaming versions of the load and profiles.
"""

__version__ = "0.1.0"
