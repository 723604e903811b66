"""Partitioned Parquet datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ("ano_ref", "semestre_ref")
) -> DataFrame:
    """Replace the dataset at ``path`` by ``df`` partitioned by ``partition_by``
    (null tags go to the null partition) and return it read back with the input's
    column names, order and types. Snappy compression, as Spark's default.

    Rows are gathered by partition first, large ones in several parts, so that their number of
    files follows from their size and not from the number of tasks."""
    df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
