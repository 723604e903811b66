"""Whole-table type inference for stacked text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aferir.functions import parse_decimal_comma, parse_integer
from aferir.operators.columns import col

# Columns that stay text whatever they hold, so that leading zeros survive.
KEEP_TEXT = ("cnpj_da_revenda",)


def inferred_types(df: DataFrame, keep_text: Sequence[str] = KEEP_TEXT) -> DataFrame:
    """One row per column: ``column_name``, ``inferred_type`` and ``non_null``.

    A text column not in ``keep_text`` is ``bigint`` when every non-null value is a
    signed whole number within 64 bits (spaces around allowed), else ``double``
    when every non-null value is a decimal-comma number, else ``string``; a column
    without non-null values stays ``string``. Other columns keep their type. The
    whole table is read once, in a single aggregation with no shuffle of rows.
    """
    aggs, rows = [], []
    for i, field in enumerate(df.schema.fields):
        c = col(field.name)
        aggs.append(F.count(c).alias(f"nn{i}"))
        if isinstance(field.dataType, T.StringType) and field.name not in keep_text:
            aggs.append(F.bool_and(c.isNull() | parse_integer(c).isNotNull()).alias(f"int{i}"))
            aggs.append(
                F.bool_and(c.isNull() | parse_decimal_comma(c).isNotNull()).alias(f"dbl{i}")
            )
            inferred = (
                F.when(F.col(f"nn{i}") == 0, F.lit("string"))
                .when(F.col(f"int{i}"), F.lit("bigint"))
                .when(F.col(f"dbl{i}"), F.lit("double"))
                .otherwise(F.lit("string"))
            )
        else:
            inferred = F.lit(field.dataType.simpleString())
        rows.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                inferred.alias("inferred_type"),
                F.col(f"nn{i}").alias("non_null"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Convert text columns to the given ``bigint`` or ``double`` types; other
    columns pass through unchanged."""
    exprs = []
    for name in df.columns:
        wanted = types.get(name)
        if wanted == "bigint" and isinstance(df.schema[name].dataType, T.StringType):
            exprs.append(parse_integer(col(name)).alias(name))
        elif wanted == "double" and isinstance(df.schema[name].dataType, T.StringType):
            exprs.append(parse_decimal_comma(col(name)).alias(name))
        else:
            exprs.append(col(name))
    return df.select(*exprs)


def scan_typed(df: DataFrame, keep_text: Sequence[str] = KEEP_TEXT) -> DataFrame:
    """Type the stacked text rows by whole-table inference.

    The inferred types (one small row per column) come back to the driver because
    the output schema depends on them; the rows themselves never do.
    """
    types = {
        r["column_name"]: r["inferred_type"]
        for r in inferred_types(df, keep_text).collect()
    }
    return apply_types(df, types)
