"""Shape, null and value profiles of a table. Each profile is one aggregation
job whose map side pre-aggregates, so only a few rows per task are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aferir.operators.columns import col, missing_value


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: the table's row and column counts, then the column's
    1-based position, exact name and Spark SQL type name."""
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "column_position int, column_name string, data_type string",
    )
    row_count = df.select(F.count(F.lit(1))).scalar()
    return meta.select(
        row_count.alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        "column_position",
        "column_name",
        "data_type",
    )


def row_counts(df: DataFrame, keep: Column) -> DataFrame:
    """One row: input rows, rows where ``keep`` holds, and the rest."""
    return df.agg(
        F.count(F.lit(1)).alias("input_rows"), F.count_if(keep).alias("kept_rows")
    ).select(
        "input_rows", "kept_rows", (F.col("input_rows") - F.col("kept_rows")).alias("dropped_rows")
    )


def null_profile(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Missing values per column (NaN counts as missing in float columns), with the
    row count of the group, optionally per group of ``by`` columns.

    Every group lists every column, the grouping columns included, with 0 where
    nothing is missing.
    """
    columns = list(df.columns)
    aggs = [F.count_if(missing_value(df, c)).alias(c) for c in columns]
    counted = (df.groupBy(*[col(b).alias(f"__by{i}") for i, b in enumerate(by)]) if by else df).agg(
        F.count(F.lit(1)).alias("__rows"), *aggs
    )
    longer = counted.select(
        *[F.col(f"__by{i}") for i in range(len(by))],
        F.col("__rows").alias("rows"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), col(c).alias("nulls"))
                    for c in columns
                ]
            )
        ),
    )
    return longer.select(
        *[F.col(f"__by{i}").alias(b) for i, b in enumerate(by)], "column_name", "nulls", "rows"
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values of each of ``columns`` with their row counts, null included."""
    longer = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value"))
                    for c in columns
                ]
            )
        )
    )
    return longer.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows under a total order: every column ascending, nulls first.

    Text sorts by code point. Each task keeps only its own first ``n`` rows, so a
    single task merges at most ``n`` rows per input split.
    """
    return df.orderBy(*[col(c).asc_nulls_first() for c in df.columns]).limit(n)


def value_frequencies(df: DataFrame, column: str, include_null: bool = True) -> DataFrame:
    """Distinct values of one column as ``raw`` with their row counts."""
    source = df if include_null else df.where(col(column).isNotNull())
    return source.groupBy(col(column).alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
