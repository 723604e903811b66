"""Appending clean rows to a typed catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aferir.columns import LOAD_COLUMNS
from aferir.operators.clean import load_rows

LOAD_DDL = (
    "revenda STRING, cnpj VARCHAR(14), regiao VARCHAR(2), uf VARCHAR(2), cidade STRING, "
    "produto STRING, data_coleta DATE, valor_venda DECIMAL(10,3), bandeira STRING"
)


def write_typed_table(
    spark: SparkSession, clean: DataFrame, name: str, location: str | None = None
) -> DataFrame:
    """Append the nine load columns of clean rows to catalog table ``name``,
    creating it with the declared types if absent; never replacing it.

    Prices are rounded half away from zero to three decimals; a text longer than
    its ``VARCHAR`` or a price that does not fit fails the insert, and the file
    commit protocol then leaves the table as it was. Returns the table.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({LOAD_DDL}) USING parquet{where}")
    load_rows(clean).select(*LOAD_COLUMNS).write.insertInto(name)
    return spark.table(name)
