"""Jobs for the column operators on their own: scan, select, rename, null
filtering and stacking by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aferir.columns import CLEAN_FROM_STACKED, REQUIRED_COLUMNS, STACKED_COLUMNS
from aferir.operators.columns import drop_null_rows as drop_incomplete
from aferir.operators.columns import rename_columns as rename
from aferir.operators.columns import select_columns as select
from aferir.operators.columns import union_by_name as stack
from aferir.session import read_table, run_dir
from aferir.sources import archives as arc

_SOURCES = [src for src, _ in CLEAN_FROM_STACKED]
_RENAMES = ", ".join(f"{src} AS {clean}" for src, clean in CLEAN_FROM_STACKED)

# The stacked survey rows as read.
SCAN_PARQUET_SQL = "SELECT * FROM survey_rows"


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked survey rows read from Parquet."""
    return read_table(spark, data_dir, "survey_rows")


# The fourteen source columns that cleaning keeps, in clean order.
SELECT_COLUMNS_SQL = f"SELECT {', '.join(_SOURCES)} FROM survey_rows"


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen source columns that cleaning keeps, in clean order."""
    return select(read_table(spark, data_dir, "survey_rows"), _SOURCES)


# Those columns under their clean names, values untouched.
RENAME_COLUMNS_SQL = f"SELECT {_RENAMES} FROM survey_rows"


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen columns under their clean names, values untouched."""
    rows = select(read_table(spark, data_dir, "survey_rows"), _SOURCES)
    return rename(rows, dict(CLEAN_FROM_STACKED))


# Renamed rows whose required fields are all present as text.
DROP_NULL_ROWS_SQL = f"SELECT * FROM ({RENAME_COLUMNS_SQL}) r WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in REQUIRED_COLUMNS
)


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renamed rows whose required fields are all present (before any parsing)."""
    return drop_incomplete(rename_columns(spark, data_dir), REQUIRED_COLUMNS)


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked survey rows with the rows of every loaded archive stacked on by
    column name; columns that one side lacks (an archive's extra column, say) are
    null-filled there, and duplicates are kept."""
    staged = arc.stage_archives(read_table(spark, data_dir, "survey_archives"))
    ingested = arc.stack_records(arc.loaded_records(staged), arc.header_names(staged))
    stored = read_table(spark, data_dir, "survey_rows").select(*STACKED_COLUMNS)
    out = f"{run_dir(spark, 'union_by_name')}/rows"
    stacked = stack([stored, ingested])
    stacked.write.mode("overwrite").parquet(out)
    return spark.read.schema(stacked.schema).parquet(out)
