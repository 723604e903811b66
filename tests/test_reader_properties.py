"""Round trips through the archive reader and whole-table type inference."""

import csv
import io
import zipfile

from hypothesis import given, settings
from hypothesis import strategies as st

from aferir.columns import NULL_TOKENS
from aferir.sources import archives as arc
from aferir.sources.typed import inferred_types, scan_typed

HEADER = ["Estado - Sigla", "Bairro", "Valor de Venda"]

# Made-up field text: separators, quotes, line breaks, accents and null tokens.
FIELDS = st.one_of(
    st.text(alphabet='ab ;"\nÇã\r', max_size=8),
    st.sampled_from(["NA", "null", "", " ", "5,499", "#N/A"]),
)


def _archive(records, line_end):
    buf = io.StringIO()
    writer = csv.writer(buf, delimiter=";", quotechar='"', lineterminator=line_end)
    writer.writerow(HEADER)
    writer.writerows(records)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        zf.writestr("a.csv", buf.getvalue().encode("utf-8"))
    return out.getvalue()


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.lists(FIELDS, min_size=3, max_size=3), min_size=1, max_size=20),
    st.sampled_from(["\n", "\r\n"]),
)
def test_records_round_trip(spark, records, line_end):
    archives = spark.createDataFrame(
        [("file:///x-2024-01.zip", 2024, 1, _archive(records, line_end))],
        "uri string, ano_ref int, semestre_ref int, content binary",
    )
    staged = arc.stage_archives(archives)
    got = sorted(arc.loaded_records(staged).collect(), key=lambda r: r["row_number"])
    assert [r["row_number"] for r in got] == list(range(1, len(records) + 1))
    for row, record in zip(got, records):
        want = {h: (None if v in NULL_TOKENS else v) for h, v in zip(HEADER, record)}
        assert row["fields"] == want


def test_whole_table_type_inference(spark):
    # Made-up text columns covering each inference outcome.
    rows = [
        ("007", " 12", "5,5", "5,5", None, "x"),
        ("010", "-3", "6", "1.234,5", None, "7"),
        (None, None, None, None, None, None),
        ("123", "99999999999999999999", ",25", "2", None, "8"),
    ]
    ddl = "cnpj_da_revenda string, a string, b string, c string, d string, e string"
    df = spark.createDataFrame(rows, ddl)
    types = {r["column_name"]: r["inferred_type"] for r in inferred_types(df).collect()}
    assert types == {
        "cnpj_da_revenda": "string",
        "a": "double",
        "b": "double",
        "c": "string",
        "d": "string",
        "e": "string",
    }
    small = df.where("a IS NULL OR a <> '99999999999999999999'")
    typed = scan_typed(small)
    assert dict(typed.dtypes) == {
        "cnpj_da_revenda": "string", "a": "bigint", "b": "double", "c": "string",
        "d": "string", "e": "string",
    }
    values = typed.orderBy("cnpj_da_revenda").collect()
    assert [r["a"] for r in values] == [None, 12, -3] and values[1]["cnpj_da_revenda"] == "007"
    assert [r["b"] for r in values] == [None, 5.5, 6.0]


def test_scan_typed_matches_a_python_parse(spark, sf01):
    import re

    from aferir.plans import profiling
    from aferir.session import read_table

    raw = read_table(spark, sf01, "survey_rows")
    typed = profiling.scan_typed(spark, sf01)
    assert typed.columns == raw.columns
    pattern = re.compile(r" *[+-]?([0-9]+(,[0-9]*)?|,[0-9]+) *")
    def parse(v):
        return None if v is None else float(v.strip().replace(",", "."))

    def order(x):
        return (x is None, x or 0.0)

    raw_values = [v for (v,) in raw.select("valor_de_compra").collect()]
    assert all(v is None or pattern.fullmatch(v) for v in raw_values)
    want = sorted((parse(v) for v in raw_values), key=order)
    got = sorted((v for (v,) in typed.select("valor_de_compra").collect()), key=order)
    assert got == want
    same = [c for c in raw.columns if c != "valor_de_compra"]
    assert raw.select(*same).exceptAll(typed.select(*same)).count() == 0
