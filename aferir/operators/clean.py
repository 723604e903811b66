"""The cleaning job: select, rename, normalise and drop incomplete survey rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aferir.columns import (
    CLEAN_FROM_SOURCE,
    CLEAN_FROM_STACKED,
    LOAD_COLUMNS,
    REQUIRED_COLUMNS,
    TARGET_MAX_LENGTH,
    TARGET_PRICE_TYPE,
)
from aferir.functions import digits_only, parse_day_first_date, parse_decimal_comma
from aferir.operators.columns import col, complete, rename_columns, select_columns


class ParseError(ValueError):
    """Raised in strict mode when a non-null date or price does not parse."""


def clean_mapping(df: DataFrame) -> Sequence[tuple[str, str]]:
    """Pick the naming preset that the input uses: publisher headers or stored names."""
    if "Estado - Sigla" in df.columns:
        return CLEAN_FROM_SOURCE
    return CLEAN_FROM_STACKED


def parse_survey_rows(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The fourteen clean columns, renamed and parsed, before any row is dropped,
    followed by the raw ``carry`` columns unchanged.

    A date or price that does not parse becomes null. Prices that are already
    numeric are only cast to double.
    """
    mapping = list(clean_mapping(df)) + [(c, c) for c in carry]
    selected = rename_columns(select_columns(df, [src for src, _ in mapping]), dict(mapping))
    price_type = selected.schema["valor_venda"].dataType
    price = (
        parse_decimal_comma(col("valor_venda"))
        if isinstance(price_type, T.StringType)
        else col("valor_venda").cast("double")
    )
    date_type = selected.schema["data_coleta"].dataType
    date = (
        parse_day_first_date(col("data_coleta"))
        if isinstance(date_type, T.StringType)
        else col("data_coleta").cast("date")
    )
    exprs = {
        "cnpj": digits_only(col("cnpj")),
        "data_coleta": date,
        "valor_venda": price,
        "ano_ref": col("ano_ref").cast("int"),
        "semestre_ref": col("semestre_ref").cast("int"),
    }
    return selected.select(
        *[exprs[c].alias(c) if c in exprs else col(c) for c in selected.columns]
    )


def parse_failures(df: DataFrame) -> tuple[Column, Column]:
    """Per-row flags: non-null raw date / raw price that does not parse."""
    mapping = dict((clean, src) for src, clean in clean_mapping(df))
    raw_date, raw_price = col(mapping["data_coleta"]), col(mapping["valor_venda"])
    bad_date = F.lit(False)
    bad_price = F.lit(False)
    if isinstance(df.schema[mapping["data_coleta"]].dataType, T.StringType):
        bad_date = raw_date.isNotNull() & parse_day_first_date(raw_date).isNull()
    if isinstance(df.schema[mapping["valor_venda"]].dataType, T.StringType):
        bad_price = raw_price.isNotNull() & parse_decimal_comma(raw_price).isNull()
    return bad_date, bad_price


def check_parseable(df: DataFrame) -> None:
    """Fail when any non-null date or price of the raw rows does not parse.

    One aggregate over the two raw columns, run on the unfiltered input, so a bad
    value fails the job even in a row that would later be dropped.
    """
    bad_date, bad_price = parse_failures(df)
    row = df.agg(
        F.count_if(bad_date).alias("bad_dates"), F.count_if(bad_price).alias("bad_prices")
    ).first()
    if row["bad_dates"] or row["bad_prices"]:
        raise ParseError(
            f"{row['bad_dates']} dates and {row['bad_prices']} prices do not parse"
        )


def clean_prices(
    df: DataFrame,
    strict: bool = True,
    observation: Observation | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Select and rename the fourteen survey columns, keep tax-id digits, parse dates
    and prices, and drop rows missing a required field.

    ``strict`` checks every raw date and price first and raises ``ParseError``
    before anything downstream runs; otherwise unparseable values become null and
    drop their row. Duplicates are kept; nothing is trimmed or case-folded.

    With an ``observation``, the input and kept row counts are gathered during the
    first action on the result, without a separate job. The observation sits under
    the filter, so the null tests are then not pushed to the scan. ``carry`` names
    raw columns to keep, unchanged, after the fourteen.
    """
    if strict:
        check_parseable(df)
    parsed = parse_survey_rows(df, carry)
    keep = complete(parsed, REQUIRED_COLUMNS)
    if observation is not None:
        parsed = parsed.observe(
            observation,
            F.count(F.lit(1)).alias("input_rows"),
            F.count_if(keep).alias("kept_rows"),
        )
    return parsed.where(keep)


def distinct_rows(rows: DataFrame) -> DataFrame:
    """One copy of each row, null equal to null.

    Rows are dealt out by all columns before they are compared: Parquet packs millions of
    survey rows into one input split, too many for a task to hold.
    """
    return rows.repartition(*rows.columns).distinct()


def load_rows(clean: DataFrame) -> DataFrame:
    """The nine load columns with the target's price type (rounded half away from zero)."""
    return clean.select(
        *[
            F.col(c).cast(TARGET_PRICE_TYPE).alias(c) if c == "valor_venda" else F.col(c)
            for c in LOAD_COLUMNS
        ]
    )


def target_rule_checks(clean: DataFrame) -> dict[str, Column]:
    """Per-row tests of the target's limits; each is true when the row breaks it.

    A null breaks no rule. The price rule holds when the value, rounded half away
    from zero to three decimals, does not fit ``decimal(10,3)``.
    """
    rules = {
        f"{name}_length": F.length(F.col(name)) > F.lit(limit)
        for name, limit in TARGET_MAX_LENGTH.items()
    }
    rules["price_range"] = F.col("valor_venda").isNotNull() & F.col("valor_venda").try_cast(
        TARGET_PRICE_TYPE
    ).isNull()
    return {k: F.coalesce(v, F.lit(False)) for k, v in rules.items()}
