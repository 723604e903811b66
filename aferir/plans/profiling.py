"""Profiles of the survey rows: shape, types, nulls, values and parse outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aferir.columns import CLEAN_COLUMNS, STACKED_COLUMNS
from aferir.functions import digits_only as digits
from aferir.functions import parse_day_first_date as parse_date
from aferir.functions import parse_decimal_comma as parse_price
from aferir.operators import clean as clean_ops
from aferir.operators import profile
from aferir.operators.quality import keep_flag
from aferir.plans.cleaning import CLEAN_ROWS_SQL, PARSED_ROWS_SQL
from aferir.session import read_table
from aferir.sources import typed

# Shape of survey_rows: its row count, 18 columns, and each column's position,
# name and stored type.
TABLE_SHAPE_SQL = "SELECT (SELECT count(*) FROM survey_rows) AS rows, 18 AS columns, * FROM (VALUES {}) t(column_position, column_name, data_type)".format(
    ", ".join(
        f"({i + 1}, '{name}', '{'int' if name in ('ano_ref', 'semestre_ref') else 'string'}')"
        for i, name in enumerate(STACKED_COLUMNS)
    )
)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the stacked survey rows, one row per column."""
    return profile.table_shape(read_table(spark, data_dir, "survey_rows"))


# Rows in, rows kept by lenient cleaning, rows dropped.
DROPPED_ROW_COUNT_SQL = f"""
SELECT i AS input_rows, k AS kept_rows, i - k AS dropped_rows
FROM (SELECT (SELECT count(*) FROM survey_rows) AS i,
             (SELECT count(*) FROM ({CLEAN_ROWS_SQL}) c) AS k) t
"""


def dropped_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that lenient cleaning keeps and drops, in one pass over the table."""
    raw = read_table(spark, data_dir, "survey_rows")
    return profile.row_counts(raw, keep_flag(raw))


def _null_count(column: str) -> str:
    nan = f" OR isnan({column})" if column == "valor_venda" else ""
    return f"count(*) FILTER (WHERE {column} IS NULL{nan})"


# Missing values per clean column after lenient parsing, before dropping.
NULL_PROFILE_SQL = f"WITH p AS ({PARSED_ROWS_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_null_count(c)} AS nulls, count(*) AS rows FROM p"
    for c in CLEAN_COLUMNS
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per clean column, after parsing and before dropping rows."""
    parsed = clean_ops.parse_survey_rows(read_table(spark, data_dir, "survey_rows"))
    return profile.null_profile(parsed)


# The same per source period; null tags form their own group.
NULL_PROFILE_BY_PERIOD_SQL = f"WITH p AS ({PARSED_ROWS_SQL}) " + " UNION ALL ".join(
    f"SELECT ano_ref, semestre_ref, '{c}' AS column_name, {_null_count(c)} AS nulls, "
    f"count(*) AS rows FROM p GROUP BY ano_ref, semestre_ref"
    for c in CLEAN_COLUMNS
)


def null_profile_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per clean column and source period, before dropping rows."""
    parsed = clean_ops.parse_survey_rows(read_table(spark, data_dir, "survey_rows"))
    by = ["ano_ref", "semestre_ref"]
    return profile.null_profile(parsed, by=by).select(*by, "column_name", "nulls", "rows")


# Distinct produto, uf and regiao values of the clean rows with their counts.
DISTINCT_VALUES_SQL = f"WITH c AS ({CLEAN_ROWS_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM c GROUP BY {c}"
    for c in ("produto", "uf", "regiao")
)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct produto, uf and regiao of the clean rows, null included, with counts."""
    clean = clean_ops.clean_prices(read_table(spark, data_dir, "survey_rows"), strict=False)
    return profile.distinct_values(clean, ["produto", "uf", "regiao"])


# First five clean rows, every column ascending with nulls first.
PREVIEW_SQL = f"SELECT * FROM ({CLEAN_ROWS_SQL}) c ORDER BY " + ", ".join(
    f"{c} ASC NULLS FIRST" for c in CLEAN_COLUMNS
) + " LIMIT 5"


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` clean rows under a total order of all fourteen columns."""
    clean = clean_ops.clean_prices(read_table(spark, data_dir, "survey_rows"), strict=False)
    return profile.preview(clean, n)


# Each distinct raw tax id with its digits-only form and row count.
DIGITS_ONLY_SQL = """
SELECT cnpj_da_revenda AS raw, regexp_replace(cnpj_da_revenda, '[^0-9]', '', 'g') AS cnpj,
       count(*) AS rows
FROM survey_rows GROUP BY cnpj_da_revenda
"""


def digits_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw tax id (null included) with its digits and row count.

    Counting comes first, so the normalisation runs once per distinct value.
    """
    counted = profile.value_frequencies(read_table(spark, data_dir, "survey_rows"), "cnpj_da_revenda")
    return counted.select("raw", digits("raw").alias("cnpj"), "rows")


# The raw survey date parsed day-first, null when malformed.
PARSED_DATE_SQL = (
    "CASE WHEN regexp_matches(data_da_coleta, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') "
    "THEN CAST(try_strptime(data_da_coleta, '%d/%m/%Y') AS DATE) END"
)
# The raw sale price parsed with a decimal comma, null when malformed.
PARSED_PRICE_SQL = (
    "CASE WHEN regexp_matches(valor_de_venda, '^ *[+-]?([0-9]+(,[0-9]*)?|,[0-9]+) *$') "
    "THEN CAST(replace(trim(valor_de_venda), ',', '.') AS DOUBLE) END"
)

# Each distinct non-null raw date with its parsed value and validity.
PARSE_DAY_FIRST_DATE_SQL = f"""
SELECT data_da_coleta AS raw, {PARSED_DATE_SQL} AS data_coleta, ({PARSED_DATE_SQL}) IS NOT NULL AS valid,
       count(*) AS rows
FROM survey_rows WHERE data_da_coleta IS NOT NULL GROUP BY data_da_coleta
"""


def parse_day_first_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct non-null raw survey date with its date, validity and count."""
    counted = profile.value_frequencies(
        read_table(spark, data_dir, "survey_rows"), "data_da_coleta", include_null=False
    )
    parsed = parse_date("raw")
    return counted.select("raw", parsed.alias("data_coleta"), parsed.isNotNull().alias("valid"), "rows")


# Each distinct non-null raw price with its parsed value and validity.
PARSE_DECIMAL_COMMA_SQL = f"""
SELECT valor_de_venda AS raw, {PARSED_PRICE_SQL} AS valor, ({PARSED_PRICE_SQL}) IS NOT NULL AS valid,
       count(*) AS rows
FROM survey_rows WHERE valor_de_venda IS NOT NULL GROUP BY valor_de_venda
"""


def parse_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct non-null raw sale price with its number, validity and count."""
    counted = profile.value_frequencies(
        read_table(spark, data_dir, "survey_rows"), "valor_de_venda", include_null=False
    )
    parsed = parse_price("raw")
    return counted.select("raw", parsed.alias("valor"), parsed.isNotNull().alias("valid"), "rows")


def _inferred_type_sql(column: str) -> str:
    if column in ("ano_ref", "semestre_ref"):
        kind = "'int'"
    elif column == "cnpj_da_revenda":
        kind = "'string'"
    else:
        integer = (
            f"{column} IS NULL OR (regexp_matches({column}, '^ *[+-]?[0-9]+ *$') "
            f"AND try_cast(trim({column}) AS BIGINT) IS NOT NULL)"
        )
        number = f"{column} IS NULL OR regexp_matches({column}, '^ *[+-]?([0-9]+(,[0-9]*)?|,[0-9]+) *$')"
        kind = (
            f"CASE WHEN count({column}) = 0 THEN 'string' WHEN bool_and({integer}) THEN 'bigint' "
            f"WHEN bool_and({number}) THEN 'double' ELSE 'string' END"
        )
    return f"SELECT '{column}' AS column_name, {kind} AS inferred_type, count({column}) AS non_null FROM survey_rows"


# Type chosen by whole-table inference for every survey_rows column.
INFER_COLUMN_TYPES_SQL = " UNION ALL ".join(_inferred_type_sql(c) for c in STACKED_COLUMNS)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type whole-table inference picks for each stacked column, with its
    non-null count."""
    return typed.inferred_types(read_table(spark, data_dir, "survey_rows"))


def scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked rows with each text column typed by whole-table inference
    (the tax id stays text)."""
    return typed.scan_typed(read_table(spark, data_dir, "survey_rows"))


