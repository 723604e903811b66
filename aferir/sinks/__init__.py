"""Writing survey data: partitioned Parquet, typed catalog tables, JDBC targets."""
