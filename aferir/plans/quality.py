"""Data-quality reports over the raw and clean survey rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aferir.columns import STACKED_COLUMNS
from aferir.operators import clean as clean_ops
from aferir.operators import quality
from aferir.plans.cleaning import CLEAN_ROWS_SQL
from aferir.plans.profiling import PARSED_DATE_SQL, PARSED_PRICE_SQL
from aferir.session import read_table, run_dir

_ROW = ", ".join(STACKED_COLUMNS)

# Raw rows with their parse-failure flags and the first reason cleaning rejects them.
_FLAGGED_ROWS_SQL = f"""
SELECT *,
  CASE WHEN bad_date THEN 'bad_date' WHEN bad_price THEN 'bad_price'
       WHEN estado_sigla IS NULL THEN 'missing_uf' WHEN bairro IS NULL THEN 'missing_bairro'
       WHEN produto IS NULL THEN 'missing_produto'
       WHEN data_da_coleta IS NULL THEN 'missing_data_coleta'
       WHEN valor_de_venda IS NULL THEN 'missing_valor_venda' END AS reason
FROM (SELECT *,
        data_da_coleta IS NOT NULL AND ({PARSED_DATE_SQL}) IS NULL AS bad_date,
        valor_de_venda IS NOT NULL AND ({PARSED_PRICE_SQL}) IS NULL AS bad_price
      FROM survey_rows) f
"""

# One line per source period: rows in, kept, dropped, bad dates, bad prices, repeats.
QUALITY_REPORT_BY_PERIOD_SQL = f"""
SELECT ano_ref, semestre_ref, count(*) AS input_rows,
       count(*) FILTER (WHERE reason IS NULL) AS kept_rows,
       count(*) FILTER (WHERE reason IS NOT NULL) AS dropped_rows,
       count(*) FILTER (WHERE bad_date) AS bad_dates,
       count(*) FILTER (WHERE bad_price) AS bad_prices,
       count(*) - count(DISTINCT ({_ROW})) AS repeated_rows
FROM ({_FLAGGED_ROWS_SQL}) r GROUP BY ano_ref, semestre_ref
"""


def quality_report_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, kept, dropped, unparseable dates and prices, and exact repeats,
    per source period."""
    return quality.quality_by_period(read_table(spark, data_dir, "survey_rows"))


# Every raw row that lenient cleaning rejects, with the first reason.
QUARANTINE_REJECTED_ROWS_SQL = (
    f"SELECT {_ROW}, reason FROM ({_FLAGGED_ROWS_SQL}) r WHERE reason IS NOT NULL"
)


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the survey rows: write the
    rejected rows with their reason to ``quarantine`` and the accepted rows, cleaned,
    to ``clean``; return the quarantined rows read back."""
    raw = read_table(spark, data_dir, "survey_rows")
    out = run_dir(spark, "quarantine_rejected_rows")
    rejected = quality.quarantine(raw)
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    clean_ops.clean_prices(raw, strict=False).write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.schema(rejected.schema).parquet(f"{out}/quarantine")


# Clean categorical values that the known domain does not list.
VALIDATE_CATEGORIES_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL}),
v AS (
  SELECT 'regiao' AS column_name, regiao AS value FROM c UNION ALL
  SELECT 'uf', uf FROM c UNION ALL SELECT 'produto', produto FROM c UNION ALL
  SELECT 'unidade_medida', unidade_medida FROM c UNION ALL SELECT 'bandeira', bandeira FROM c)
SELECT column_name, value, count(*) AS rows FROM v
WHERE value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_domain d
                  WHERE d.column_name = v.column_name AND d.value = v.value)
GROUP BY column_name, value
"""


def validate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean values of regiao, uf, produto, unidade_medida and bandeira outside the
    known domain, with their row counts."""
    clean = clean_ops.clean_prices(read_table(spark, data_dir, "survey_rows"), strict=False)
    domain = read_table(spark, data_dir, "category_domain")
    return quality.out_of_domain(
        clean, domain, ["regiao", "uf", "produto", "unidade_medida", "bandeira"]
    )


# Raw spellings sharing a folded form (NFC, trimmed, upper case) with another.
CATEGORY_VARIANTS_SQL = """
WITH v AS (
  SELECT 'estado_sigla' AS column_name, estado_sigla AS raw FROM survey_rows UNION ALL
  SELECT 'municipio', municipio FROM survey_rows UNION ALL
  SELECT 'produto', produto FROM survey_rows UNION ALL
  SELECT 'bandeira', bandeira FROM survey_rows),
c AS (SELECT column_name, raw, upper(trim(nfc_normalize(raw))) AS folded, count(*) AS rows
      FROM v WHERE raw IS NOT NULL GROUP BY column_name, raw)
SELECT column_name, raw, folded, rows FROM c
WHERE (column_name, folded) IN (
  SELECT (column_name, folded) FROM c GROUP BY column_name, folded HAVING count(*) >= 2)
"""


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings of state, city, fuel and brand that differ only in case,
    surrounding spaces or Unicode form."""
    raw = read_table(spark, data_dir, "survey_rows")
    return quality.spelling_variants(raw, ["estado_sigla", "municipio", "produto", "bandeira"])


# Clean rows per tagged period dated before (late) or after (early) it.
LATE_ROWS_REPORT_SQL = f"""
SELECT ano_ref, semestre_ref, count(*) AS rows,
  count(*) FILTER (WHERE year(data_coleta) * 2 + CASE WHEN month(data_coleta) <= 6 THEN 1 ELSE 2 END
                         < ano_ref * 2 + semestre_ref) AS late_rows,
  count(*) FILTER (WHERE year(data_coleta) * 2 + CASE WHEN month(data_coleta) <= 6 THEN 1 ELSE 2 END
                         > ano_ref * 2 + semestre_ref) AS early_rows,
  min(data_coleta) AS earliest_date, max(data_coleta) AS latest_date
FROM ({CLEAN_ROWS_SQL}) c
WHERE ano_ref IS NOT NULL AND semestre_ref IS NOT NULL
GROUP BY ano_ref, semestre_ref
"""


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source period, clean rows whose date lies outside the period's half-year."""
    clean = clean_ops.clean_prices(read_table(spark, data_dir, "survey_rows"), strict=False)
    return quality.period_lateness(clean)


# Raw rows occurring more than once, with their number of copies.
DUPLICATE_ROWS_REPORT_SQL = (
    f"SELECT {_ROW}, count(*) AS copies FROM survey_rows GROUP BY ALL HAVING count(*) >= 2"
)


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats among the survey rows and how many copies each has."""
    return quality.duplicate_rows(read_table(spark, data_dir, "survey_rows"))


# Station, fuel and date keys with more than one distinct clean price.
CONFLICTING_OBSERVATIONS_SQL = f"""
SELECT cnpj, produto, data_coleta, count(*) AS rows, count(DISTINCT valor_venda) AS prices,
       min(valor_venda) AS min_price, max(valor_venda) AS max_price
FROM ({CLEAN_ROWS_SQL}) c WHERE cnpj IS NOT NULL AND cnpj <> ''
GROUP BY cnpj, produto, data_coleta HAVING count(DISTINCT valor_venda) >= 2
"""


def conflicting_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station, fuel and date combinations reported with two or more prices."""
    clean = clean_ops.clean_prices(read_table(spark, data_dir, "survey_rows"), strict=False)
    return quality.conflicting_prices(clean)


# Raw tax ids whose digits-only form is not exactly 14 digits.
TAX_ID_ANOMALIES_SQL = """
SELECT raw, cnpj,
  CASE WHEN raw IS NULL THEN 'missing' WHEN cnpj = '' THEN 'no_digits'
       WHEN length(cnpj) < 14 THEN 'too_short' ELSE 'too_long' END AS problem, rows
FROM (SELECT cnpj_da_revenda AS raw, regexp_replace(cnpj_da_revenda, '[^0-9]', '', 'g') AS cnpj,
             count(*) AS rows FROM survey_rows GROUP BY cnpj_da_revenda) t
WHERE raw IS NULL OR length(cnpj) <> 14
"""


def tax_id_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tax ids that do not normalise to fourteen digits, by kind of problem."""
    return quality.tax_id_problems(read_table(spark, data_dir, "survey_rows"))


_VIOLATION_COLS = "revenda, cnpj, regiao, uf, produto, data_coleta, valor_venda"

# Clean rows the typed target would reject, one row per broken rule.
TARGET_TYPE_VIOLATIONS_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL})
SELECT 'cnpj_length' AS rule, {_VIOLATION_COLS} FROM c WHERE length(cnpj) > 14
UNION ALL SELECT 'regiao_length', {_VIOLATION_COLS} FROM c WHERE length(regiao) > 2
UNION ALL SELECT 'uf_length', {_VIOLATION_COLS} FROM c WHERE length(uf) > 2
UNION ALL SELECT 'price_range', {_VIOLATION_COLS} FROM c
  WHERE valor_venda IS NOT NULL AND try_cast(valor_venda AS DECIMAL(10,3)) IS NULL
"""


def target_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows that the typed target table would reject, with each rule broken."""
    clean = clean_ops.clean_prices(read_table(spark, data_dir, "survey_rows"), strict=False)
    return quality.target_violations(clean)
