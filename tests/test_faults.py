"""Inputs and clusters that misbehave. The archives and prices are made up for the tests."""

import io
import random
import zipfile
import zlib

import pytest

from aferir.operators.clean import clean_prices
from aferir.operators.prices import brand_comparison, ethanol_gasoline_correlation, exact_mean
from aferir.session import read_table
from aferir.sources import archives as arc


def _zip(text: bytes, name="f.csv") -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(name, text)
    return out.getvalue()


def _staged(spark, contents):
    rows = [(f"f{i}", 2020, 1, bytearray(c)) for i, c in enumerate(contents)]
    files = spark.createDataFrame(rows, "uri string, ano_ref int, semestre_ref int, content binary")
    return arc.stage_archives(files)


def test_a_bad_archive_is_one_failed_row(spark):
    good = _zip("Produto;Municipio\nETANOL;A\n".encode())
    body = _zip(b"Produto\n" + b"x" * 5000)
    corrupt = bytearray(body)
    corrupt[45:60] = zlib.compress(b"?")[:15].ljust(15, b"\xff")
    encrypted = bytearray(good)
    encrypted[6] |= 1
    encrypted[encrypted.rindex(b"PK\x01\x02") + 8] |= 1
    open_quote = _zip(b'Produto\n"ETANOL\nDIESEL\nGNV\n')
    late_byte = _zip(b"Produto\nA;B\n" + b"\xff\n")
    staged = _staged(spark, [good, corrupt, encrypted, body[:60], open_quote, late_byte])
    found = {r["uri"]: r for r in arc.file_statuses(staged).collect()}
    assert [found[f"f{i}"]["loaded"] for i in range(6)] == [True] + [False] * 5
    assert found["f5"]["status"] == "bad_encoding"
    assert arc.loaded_records(staged).count() == 1


def test_only_line_feeds_end_records(spark):
    staged = _staged(spark, [_zip(b'A;B\r\nx\ry;1\r\n"p\r\nq";2\nlast;3')])
    rows = arc.stack_records(arc.loaded_records(staged), ["A", "B"]).collect()
    assert sorted((r[0], r[1]) for r in rows) == [("last", "3"), ("p\r\nq", "2"), ("x\ry", "1")]


def test_spellings_of_one_column_are_merged(spark):
    staged = _staged(spark, [_zip("Municipio\nA\n".encode()), _zip("Município\nB\n".encode())])
    rows = arc.stack_records(arc.loaded_records(staged), arc.header_names(staged))
    assert sorted(r["municipio"] for r in rows.collect()) == ["A", "B"]


@pytest.mark.parametrize("copies", [1, 12])
def test_prices_beyond_the_exact_type_count_in_full(spark, copies):
    made_up = [("BRANCA", 5.0), ("BRANCA", None), *[("ALVORADA", 1e20)] * copies]
    rows = spark.createDataFrame(made_up, "bandeira string, valor_venda double").selectExpr(
        "'GNV' AS produto", "DATE'2024-01-01' AS data_coleta", "*"
    )
    assert rows.agg(exact_mean()).first()[0] == pytest.approx((5 + copies * 1e20) / (copies + 1))
    brands = {row["bandeira"]: row for row in brand_comparison(rows.where("valor_venda is not null")).collect()}
    assert brands["ALVORADA"]["avg_price"] == pytest.approx(1e20)
    assert brands["BRANCA"]["avg_price"] == 5.0 and brands["BRANCA"]["brand_rank"] == 1
    assert brands["BRANCA"]["all_avg"] == pytest.approx((5 + copies * 1e20) / (copies + 1))


def test_equal_means_are_equal_in_any_order(spark):
    prices = [0.1, 0.2, 0.3, 4.999, 7.123, 5.5] * 50
    groups = [(group, price) for group in range(6) for price in random.Random(group).sample(prices, len(prices))]
    rows = spark.createDataFrame(groups, "station int, valor_venda double").repartition(7)
    assert rows.groupBy("station").agg(exact_mean().alias("mean")).select("mean").distinct().count() == 1


def test_equal_prices_have_no_correlation(spark):
    made_up = [(f"{station:014d}", fuel, 5.0) for station in range(3) for fuel in ("ETANOL", "GASOLINA")]
    rows = spark.createDataFrame(made_up, "cnpj string, produto string, valor_venda double")
    rows = rows.selectExpr("'SP' AS uf", "DATE'2024-01-01' AS data_coleta", "*")
    assert [tuple(row)[2:] for row in ethanol_gasoline_correlation(rows).collect()] == [(3, None)]
