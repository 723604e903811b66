"""Selecting, renaming, null filtering and stacking of columns by exact name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(name: str) -> Column:
    """Column by exact name; names may hold spaces, dots or dashes."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep ``names`` in the given order.

    Names compare exactly (case-sensitive, unlike Spark's resolver); every missing
    name is listed in the error.
    """
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    return df.select(*[col(n) for n in names])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by exact name; keys that are not columns are ignored."""
    present = set(df.columns)
    exact = {old: new for old, new in mapping.items() if old in present and old != new}
    if not exact:
        return df
    return df.select(*[col(c).alias(exact.get(c, c)) for c in df.columns])


def missing_value(df: DataFrame, name: str) -> Column:
    """True when a value is missing: null, or NaN in a floating-point column."""
    c = col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def complete(df: DataFrame, subset: Iterable[str]) -> Column:
    """True when none of ``subset`` is missing in the row."""
    cond = F.lit(True)
    for name in subset:
        cond = cond & ~missing_value(df, name)
    return cond


def drop_null_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop every row in which one of ``subset`` is missing.

    Written as a conjunction of ``isNotNull`` tests (not ``na.drop``) so that the
    tests reach the Parquet scan as pushed filters.
    """
    select_columns(df, subset)  # fail early, listing unknown names
    return df.where(complete(df, subset))


def filter_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Whole rows in which ``column`` is missing (null, or NaN for floats)."""
    select_columns(df, [column])
    return df.where(missing_value(df, column))


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates.

    Columns absent from a frame are null-filled. Column order is that of first
    appearance. Stack text before typing it: under ANSI mode an integer column
    stacked on a text column is a cast error.
    """
    if not frames:
        raise ValueError("nothing to stack")
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def tag_period(df: DataFrame, year: int | Column, half: int | Column) -> DataFrame:
    """Add ``ano_ref`` and ``semestre_ref``: the period of the file a row came from."""
    y = year if isinstance(year, Column) else F.lit(year)
    h = half if isinstance(half, Column) else F.lit(half)
    return df.withColumns({"ano_ref": y.cast("int"), "semestre_ref": h.cast("int")})


def tag_period_from_path(df: DataFrame, path_column: str = "uri") -> DataFrame:
    """Period tags read from a file name of the form ``...-YYYY-0S...``."""
    pattern = r"-([0-9]{4})-0([12])"
    return tag_period(
        df,
        F.regexp_extract(col(path_column), pattern, 1).try_cast("int"),
        F.regexp_extract(col(path_column), pattern, 2).try_cast("int"),
    )
