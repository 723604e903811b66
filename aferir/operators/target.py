"""Checks of the loaded target table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aferir.columns import LOAD_COLUMNS


def duplicate_loads(target: DataFrame) -> DataFrame:
    """Groups of target rows equal in all nine load columns (null equal to null):
    ``copies``, the smallest id to keep and the other ids, ascending, to drop.

    A group holds the copies of one row, so its id list is as long as its copies.
    """
    groups = target.groupBy(*LOAD_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("id").alias("keep_id"),
        F.sort_array(F.collect_list("id")).alias("__ids"),
    )
    return groups.where(F.col("copies") >= 2).select(
        *LOAD_COLUMNS, "copies", "keep_id", F.slice("__ids", 2, F.col("copies") - 1).alias("drop_ids")
    )


def without_duplicate_loads(target: DataFrame) -> DataFrame:
    """The target with every repeated load removed: one row per group of equal
    rows, the one with the smallest id. Keeps are found by aggregation, then a
    semi join on id, so no group's rows are ever collected."""
    keep = target.groupBy(*LOAD_COLUMNS).agg(F.min("id").alias("id")).select("id")
    return target.join(keep, "id", "left_semi")
