"""Cleaning jobs over the stacked survey rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from aferir.columns import CLEAN_COLUMNS
from aferir.operators import clean as ops
from aferir.operators.columns import filter_null_rows as keep_null_rows
from aferir.session import read_table, run_dir

# Survey rows renamed and parsed (lenient), before incomplete rows are dropped.
PARSED_ROWS_SQL = r"""
SELECT revenda,
       regexp_replace(cnpj_da_revenda, '[^0-9]', '', 'g') AS cnpj,
       regiao_sigla AS regiao, estado_sigla AS uf, municipio AS cidade, bairro, cep, produto,
       CASE WHEN regexp_matches(data_da_coleta, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
            THEN CAST(try_strptime(data_da_coleta, '%d/%m/%Y') AS DATE) END AS data_coleta,
       CASE WHEN regexp_matches(valor_de_venda, '^ *[+-]?([0-9]+(,[0-9]*)?|,[0-9]+) *$')
            THEN CAST(replace(trim(valor_de_venda), ',', '.') AS DOUBLE) END AS valor_venda,
       unidade_de_medida AS unidade_medida, bandeira, ano_ref, semestre_ref
FROM survey_rows
"""

# Clean survey rows (lenient): parsed rows with every required field present.
CLEAN_ROWS_SQL = f"""
SELECT * FROM ({PARSED_ROWS_SQL}) parsed
WHERE uf IS NOT NULL AND bairro IS NOT NULL AND produto IS NOT NULL
  AND data_coleta IS NOT NULL AND valor_venda IS NOT NULL
"""


def clean_survey(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Clean rows of ``survey_rows``.

    Lenient by default, because the survey tables hold a few malformed dates and
    prices that strict mode rejects by design.
    """
    return ops.clean_prices(read_table(spark, data_dir, "survey_rows"), strict=strict)


def clean_prices(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Clean the survey rows and write the clean table.

    In strict mode every raw date and price is checked before anything is
    written. The input, kept and dropped row counts are gathered while writing
    (``Observation``) and stored beside the table in ``_counts``.
    """
    observation = Observation("clean_prices")
    clean = ops.clean_prices(
        read_table(spark, data_dir, "survey_rows"), strict=strict, observation=observation
    )
    out = run_dir(spark, "clean_prices")
    clean.write.mode("overwrite").parquet(f"{out}/table")
    counts = observation.get
    spark.createDataFrame(
        [(counts["input_rows"], counts["kept_rows"], counts["input_rows"] - counts["kept_rows"])],
        "input_rows bigint, kept_rows bigint, dropped_rows bigint",
    ).write.mode("overwrite").parquet(f"{out}/_counts")
    return spark.read.schema(clean.schema).parquet(f"{out}/table")


# Parsed rows whose uf is missing (the default column of filter_null_rows).
NULL_UF_ROWS_SQL = f"SELECT * FROM ({PARSED_ROWS_SQL}) parsed WHERE uf IS NULL"


def filter_null_rows(spark: SparkSession, data_dir: str, column: str = "uf") -> DataFrame:
    """Parsed survey rows (lenient, before dropping) in which ``column`` is missing."""
    if column not in CLEAN_COLUMNS:
        raise KeyError(f"{column} is not a clean column")
    parsed = ops.parse_survey_rows(read_table(spark, data_dir, "survey_rows"))
    return keep_null_rows(parsed, column)


# Clean rows with exact repeats removed.
DISTINCT_CLEAN_ROWS_SQL = f"SELECT DISTINCT * FROM ({CLEAN_ROWS_SQL}) clean"


def deduplicate_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table with exact repeats removed and return it.

    Rows compare on all fourteen clean columns, so raw spellings that clean to the
    same row count as one.
    """
    distinct = ops.distinct_rows(clean_survey(spark, data_dir))
    out = run_dir(spark, "deduplicate_clean_rows")
    distinct.write.mode("overwrite").parquet(out)
    return spark.read.schema(distinct.schema).parquet(out)
