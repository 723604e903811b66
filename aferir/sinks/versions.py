"""Parquet datasets that change in one step.

New rows are written beside the old ones, and one small commit row makes them current. A
reader sees the dataset as it was before or as it is after, and a job that fails midway leaves
it unchanged. Earlier versions stay where they are, so running readers keep their files.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aferir.operators.joins import broadcast_if_small

COMMIT = "version string"
ATTEMPT = (
    "uri string, published_at timestamp, status string, started_at timestamp, finished_at timestamp, "
    "n_rows long, message string, version string"
)


def new_version() -> str:
    """A name for new rows that sorts after those of earlier ones."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def read_if_present(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet data at ``path``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _append_one_file(rows: DataFrame, path: str) -> None:
    rows.coalesce(1).write.mode("append").parquet(path)


def replace_dataset(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Make ``df`` the content of the dataset at ``path`` and return it read back."""
    spark, version = df.sparkSession, new_version()
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    rows.write.partitionBy(*partition_by).parquet(f"{path}/{version}")
    _append_one_file(spark.createDataFrame([(version,)], COMMIT), f"{path}/_versions")
    return read_dataset(spark, path, df.schema)


def read_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current rows of a dataset written by ``replace_dataset``; none if there is none."""
    version = read_if_present(spark, f"{path}/_versions", COMMIT).agg(F.max("version")).first()[0]
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{version}").select(*schema.names)


def store_files(rows: DataFrame, attempts: DataFrame, path: str) -> str:
    """Put the rows of some source files into the dataset at ``path`` and return their version.

    ``rows`` carry the ``uri`` of their file; ``attempts`` has one row per file that was tried
    (the columns of ``ATTEMPT`` but ``version``). Writing the attempts makes the rows current:
    each file with status 'ok' then has its new rows only, all other files keep theirs.
    """
    version = new_version()
    rows.write.parquet(f"{path}/rows/version={version}")
    _append_one_file(attempts.withColumn("version", F.lit(version)), f"{path}/_attempts")
    return version


def file_attempts(spark: SparkSession, path: str) -> DataFrame:
    """Every attempt to load a file into the dataset at ``path``."""
    return read_if_present(spark, f"{path}/_attempts", ATTEMPT)


def read_files(spark: SparkSession, path: str, schema: StructType, version: str | None = None) -> DataFrame:
    """The current rows of a dataset written by ``store_files``, or those of one version."""
    stored = read_if_present(spark, f"{path}/rows", StructType(schema.fields).add("version", "string"))
    if version:
        return stored.where(F.col("version") == version).select(*schema.names)
    current = file_attempts(spark, path).where("status = 'ok'").groupBy("uri").agg(F.max("version").alias("version"))
    return stored.join(broadcast_if_small(current), ["uri", "version"], "left_semi").select(*schema.names)
