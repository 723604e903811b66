"""Cleaning rules on made-up edge rows, strict mode, and properties."""

import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aferir.columns import STACKED_COLUMNS
from aferir.functions import digits_only, parse_day_first_date, parse_decimal_comma
from aferir.operators import clean
from aferir.operators.quality import quarantine
from aferir.session import read_table

# The valid row that each edge case changes; all values are made up.
BASE = {
    "regiao_sigla": "SE", "estado_sigla": "SP", "municipio": "SÃO PAULO", "revenda": "POSTO",
    "cnpj_da_revenda": "00.000.001/0001-00", "nome_da_rua": "RUA A", "numero_rua": "1",
    "complemento": None, "bairro": "CENTRO", "cep": "01001-000", "produto": "GASOLINA",
    "data_da_coleta": "05/03/2024", "valor_de_venda": "5,499", "valor_de_compra": None,
    "unidade_de_medida": "R$ / litro", "bandeira": "BRANCA", "ano_ref": 2024, "semestre_ref": 1,
}


def _frame(spark, changes):
    rows = [tuple({**BASE, **c}[k] for k in STACKED_COLUMNS) for c in changes]
    ddl = ", ".join(
        f"{c} {'int' if c in ('ano_ref', 'semestre_ref') else 'string'}" for c in STACKED_COLUMNS
    )
    return spark.createDataFrame(rows, ddl)


def test_kept_edge_rows(spark):
    df = _frame(spark, [
        {}, {}, {"data_da_coleta": "5/3/2024", "valor_de_venda": "6"},
        {"cnpj_da_revenda": None}, {"cnpj_da_revenda": "abc"}, {"valor_de_venda": "-0,5"},
        {"bairro": " "}, {"data_da_coleta": "05/03/2023", "ano_ref": 2024},
    ])
    rows = clean.clean_prices(df, strict=True).collect()
    assert len(rows) == 8
    assert rows[0]["data_coleta"] == datetime.date(2024, 3, 5) and rows[0]["valor_venda"] == 5.499
    assert rows[0]["cnpj"] == "00000001000100"
    assert (rows[2]["data_coleta"], rows[2]["valor_venda"]) == (datetime.date(2024, 3, 5), 6.0)
    assert rows[3]["cnpj"] is None and rows[4]["cnpj"] == ""
    assert rows[5]["valor_venda"] == -0.5 and rows[6]["bairro"] == " "
    assert rows[7]["ano_ref"] == 2024 and rows[7]["data_coleta"].year == 2023


def test_dropped_edge_rows(spark):
    required = ["estado_sigla", "bairro", "produto", "data_da_coleta", "valor_de_venda"]
    changes = [{c: None} for c in required] + [{c: None for c in STACKED_COLUMNS}]
    df = _frame(spark, changes)
    assert clean.clean_prices(df, strict=True).count() == 0
    reasons = [r["reason"] for r in quarantine(df).collect()]
    assert reasons == [
        "missing_uf", "missing_bairro", "missing_produto", "missing_data_coleta",
        "missing_valor_venda", "missing_uf",
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"data_da_coleta": "31/02/2024"},
        {"data_da_coleta": "2024-03-05"},
        {"data_da_coleta": "05/03/24"},
        {"data_da_coleta": "31/02/2024", "estado_sigla": None},
        {"valor_de_venda": "5.49"},
        {"valor_de_venda": "1.234,5"},
    ],
)
def test_rejects(spark, change):
    df = _frame(spark, [{}, change])
    with pytest.raises(clean.ParseError):
        clean.clean_prices(df, strict=True)
    assert clean.clean_prices(df, strict=False).count() == 1
    assert quarantine(df).first()["reason"] in ("bad_date", "bad_price")


def test_kept_plus_quarantined_is_input(spark, odd):
    raw = read_table(spark, odd, "survey_rows")
    kept = clean.clean_prices(raw, strict=False).count()
    assert kept + quarantine(raw).count() == raw.count()


def test_result_does_not_depend_on_partitioning(spark, odd):
    raw = read_table(spark, odd, "survey_rows")
    a = clean.clean_prices(raw, strict=False).collect()
    b = clean.clean_prices(raw.repartition(13), strict=False).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=8))
def test_digits_only_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(digits_only("t").alias("d"), digits_only(digits_only("t")).alias("dd")).collect()
    for t, r in zip(texts, rows):
        assert r["d"] == r["dd"] == "".join(ch for ch in t if "0" <= ch <= "9")


@settings(max_examples=30, deadline=None)
@given(
    st.integers(0, 999), st.integers(0, 999), st.sampled_from(["", "-", "+"]),
    st.sampled_from(["", " "]),
)
def test_decimal_comma_round_trip(spark, whole, frac, sign, pad):
    text = f"{pad}{sign}{whole},{frac:03d}{pad}"
    got = spark.createDataFrame([(text,)], "t string").select(parse_decimal_comma("t")).first()[0]
    assert got == float(f"{sign}{whole}.{frac:03d}")


@settings(max_examples=30, deadline=None)
@given(st.dates(datetime.date(1900, 1, 1), datetime.date(2100, 12, 31)), st.booleans())
def test_day_first_date_round_trip(spark, day, padded):
    text = day.strftime("%d/%m/%Y") if padded else f"{day.day}/{day.month}/{day.year}"
    got = spark.createDataFrame([(text,)], "t string").select(parse_day_first_date("t")).first()[0]
    assert got == day


def test_clean_rows_counts_observed(spark, odd):
    from pyspark.sql import Observation

    raw = read_table(spark, odd, "survey_rows")
    obs = Observation("counts")
    kept = clean.clean_prices(raw, strict=False, observation=obs).count()
    assert obs.get["input_rows"] == raw.count() and obs.get["kept_rows"] == kept
    assert raw.where(F.col("valor_de_venda").isNull()).count() > 0


def test_command_line_runs_a_job(spark, odd, tmp_path):
    from aferir.__main__ import main, resolve
    from aferir.plans import profiling

    assert resolve("profiling.null_profile") is profiling.null_profile
    main(["profiling.null_profile", odd, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 14
    with pytest.raises(clean.ParseError):
        main(["cleaning.clean_prices", odd, str(tmp_path / "strict"), "--strict"])


def test_drop_null_rows_is_idempotent(spark, odd):
    from aferir.operators.columns import drop_null_rows

    parsed = clean.parse_survey_rows(read_table(spark, odd, "survey_rows"))
    once = drop_null_rows(parsed, ["uf", "bairro", "produto", "data_coleta", "valor_venda"])
    twice = drop_null_rows(once, ["uf", "bairro", "produto", "data_coleta", "valor_venda"])
    assert once.count() == twice.count() == clean.clean_prices(
        read_table(spark, odd, "survey_rows"), strict=False
    ).count()
