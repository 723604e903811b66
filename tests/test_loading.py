"""Loads into the typed target: ids, limits, idempotence and round trips."""

import datetime
import decimal
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F
from aferir.session import read_table, run_dir
from aferir.sinks.typed_table import write_typed_table
from tests.compare import  duck


def _sql_rows(sql, data_dir):
    return duck(data_dir).sql(sql).fetchall()


def _max_id(spark, data_dir):
    return read_table(spark, data_dir, "fuel_prices").agg(F.max("id")).first()[0]


def _assert_dense(ids, start):
    assert sorted(ids) == list(range(start + 1, start + 1 + len(ids)))


def _clean_rows(spark, rows):
    """Clean-shaped rows; every value is made up for the test."""
    return spark.createDataFrame(
        [
            ("POSTO", cnpj, regiao, uf, "CIDADE", "GASOLINA", datetime.date(2024, 3, 5), price, "BRANCA")
            for cnpj, regiao, uf, price in rows
        ],
        "revenda string, cnpj string, regiao string, uf string, cidade string, produto string, "
        "data_coleta date, valor_venda double, bandeira string",
    )


def test_typed_table_limits(spark):
    name = f"limits_{uuid.uuid4().hex[:8]}"
    location = f"{run_dir(spark, 'test_limits')}/{name}"
    ok = _clean_rows(spark, [("00000001000100", "SE", "SP", 5.4995), (None, None, "RJ", -0.5)])
    table = write_typed_table(spark, ok, name, location)
    prices = sorted(r["valor_venda"] for r in table.collect())
    assert prices == [decimal.Decimal("-0.500"), decimal.Decimal("5.500")]
    for bad in [("000000010001000", "SE", "SP", 5.0), ("1", "SE", "SPX", 5.0), ("1", "SE", "SP", 1e7)]:
        with pytest.raises(Exception):
            write_typed_table(spark, _clean_rows(spark, [bad]), name, location)
    assert spark.table(name).count() == 2


def test_typed_table_appends_never_replace(spark, odd):
    from aferir.plans.cleaning import clean_survey

    name = f"appends_{uuid.uuid4().hex[:8]}"
    location = f"{run_dir(spark, 'test_appends')}/{name}"
    rows = clean_survey(spark, odd)
    n = rows.count()
    write_typed_table(spark, rows, name, location)
    table = write_typed_table(spark, rows, name, location)
    assert table.count() == 2 * n
    counts = Counter(table.collect())
    assert all(c % 2 == 0 for c in counts.values())
