"""Archive reading and ingest, checked against a brute-force reading of each
archive with zipfile and pandas, and against made-up edge-case archives."""

import io
import zipfile
from collections import Counter

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aferir.columns import SOURCE_COLUMNS, STACKED_COLUMNS, plain_name
from aferir.plans import columns as column_jobs
from aferir.plans import ingest as jobs
from aferir.session import read_table
from aferir.sources import archives as arc
from tests.compare import compare_with_sql


def brute_force(data_dir, name="survey_archives"):
    """uri -> (ano, semestre, members, status, text, loaded, frame or None)."""
    table = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    out = {}
    for row in table:
        content, members, status, text, frame = row["content"], None, None, None, None
        if content is None:
            status = "missing"
        else:
            try:
                zf = zipfile.ZipFile(io.BytesIO(content))
                names = [i.filename for i in zf.infolist()]
                members = len(names)
                status = "member_count" if members != 1 else None
            except zipfile.BadZipFile:
                status = "not_zip"
            if status is None:
                raw = zf.read(names[0])
                try:
                    text = raw.decode("utf-8")
                    text = text[1:] if text.startswith("\ufeff") else text
                    status = "ok"
                except UnicodeDecodeError:
                    status = "bad_encoding"
        if status == "ok":
            try:
                frame = pd.read_csv(io.BytesIO(raw), sep=";", dtype=str, encoding="utf-8")
            except Exception:
                frame = None
        out[row["uri"]] = (row["ano_ref"], row["semestre_ref"], members, status, text, frame)
    return out


@pytest.fixture(scope="module", params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def expected(folder):
    return brute_force(folder)


def test_scan_zipped_csv(spark, folder, expected):
    rows = jobs.scan_zipped_csv(spark, folder).collect()
    assert {r["uri"]: (r["members"], r["status"], r["text"]) for r in rows} == {
        uri: (e[2], e[3], e[4]) for uri, e in expected.items()
    }


def test_load_report(spark, folder, expected):
    rows = jobs.load_report(spark, folder).collect()
    got = {r["uri"]: (r["ok"], r["n_rows"], r["error"] is None) for r in rows}
    want = {
        uri: (e[5] is not None, None if e[5] is None else len(e[5]), e[5] is not None)
        for uri, e in expected.items()
    }
    assert got == want


def test_period_coverage(spark, folder, expected):
    rows = {(r["ano_ref"], r["semestre_ref"]): r for r in jobs.period_coverage(spark, folder).collect()}
    assert len(rows) == 14
    for (year, half), r in rows.items():
        files = [e for e in expected.values() if (e[0], e[1]) == (year, half)]
        loaded = [e for e in files if e[5] is not None]
        assert r["files"] == len(files) and r["loaded"] == len(loaded)
        assert r["failed"] == len(files) - len(loaded)
        assert r["data_rows"] == sum(len(e[5]) for e in loaded)
        assert r["covered"] == bool(loaded)


def test_ingest_matches_pandas(spark, folder, expected):
    got = jobs.ingest_periods(spark, folder)
    frames = []
    for uri, e in expected.items():
        if e[5] is not None:
            f = e[5].rename(columns=plain_name)
            frames.append(f.assign(ano_ref=e[0], semestre_ref=e[1]))
    want = pd.concat(frames, ignore_index=True)
    cols = list(STACKED_COLUMNS)
    for c in cols:
        if c not in want.columns:
            want[c] = None
    want = want[cols].astype(object).where(want[cols].notna(), None)
    assert Counter(tuple(r) for r in got.select(*cols).collect()) == Counter(
        tuple(r) for r in want.itertuples(index=False)
    )
    assert "codigo_produto" in got.columns


def test_header_drift(spark, folder, expected):
    rows = {r["uri"]: r for r in jobs.header_drift_report(spark, folder).collect()}
    readable = {u: e for u, e in expected.items() if e[3] == "ok"}
    assert set(rows) == set(readable)
    for uri, e in readable.items():
        header = list(pd.read_csv(io.StringIO(e[4]), sep=";", dtype=str, nrows=0).columns)
        r = rows[uri]
        assert r["header"] == header
        assert r["missing"] == [c for c in SOURCE_COLUMNS if c not in header]
        assert r["extra"] == [c for c in header if c not in SOURCE_COLUMNS]
        present = [c for c in header if c in SOURCE_COLUMNS]
        assert r["reordered"] == (present != [c for c in SOURCE_COLUMNS if c in header])


def test_scan_period_range(spark, sf01):
    compare_with_sql(jobs.scan_period_range(spark, sf01), jobs.SCAN_PERIOD_RANGE_SQL, sf01)


def test_scan_period_range_covers_every_pair(spark, sf01):
    rows = jobs.scan_period_range(spark, sf01, 2018, 2020).collect()
    assert {(r["ano_ref"], r["semestre_ref"]) for r in rows} == {
        (y, h) for y in (2018, 2019, 2020) for h in (1, 2)
    }
    assert jobs.scan_period_range(spark, sf01, 2021, 2020).count() == 0


def test_scan_delimited_rows(spark, folder, expected):
    got = jobs.scan_delimited(spark, folder)
    per_file = dict(got.groupBy("uri").agg(F.max("row_number")).collect())
    want = {u: len(e[5]) for u, e in expected.items() if e[5] is not None and len(e[5])}
    assert per_file == want


def test_union_by_name(spark, folder, expected):
    got = column_jobs.union_by_name(spark, folder)
    loaded = sum(len(e[5]) for e in expected.values() if e[5] is not None)
    stored = pq.read_metadata(f"{folder}/survey_rows.parquet").num_rows
    assert got.count() == stored + loaded
    assert got.where(F.col("codigo_produto").isNotNull()).count() > 0


# Made-up archives covering the file-level edge cases; every value is invented.
HEADER = "Estado - Sigla;Bairro;Produto;Data da Coleta;Valor de Venda"


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


EDGE_FILES = {
    "good": _zip([(
        "a.csv",
        ("\ufeff" + HEADER + "\r\nSP;\"CENTRO; NORTE\";GASOLINA;05/03/2024;5,499\r\n"
         "RJ;\"VILA \"\"A\"\"\nB\";ETANOL;5/3/2024;NA\r\n\r\nMG;;GNV\r\n").encode("utf-8"),
    )]),
    "reordered": _zip([("b.csv", ("Produto;Estado - Sigla;Extra\nDIESEL;BA;x\n").encode("utf-8"))]),
    "header_only": _zip([("c.csv", (HEADER + "\n").encode("utf-8"))]),
    "latin1": _zip([("d.csv", (HEADER + "\nSP;SÃO JOÃO;GASOLINA;05/03/2024;5,499\n").encode("latin-1"))]),
    "surplus": _zip([("e.csv", (HEADER + "\nSP;A;GNV;05/03/2024;4,1\nSP;A;GNV;05/03/2024;4,1;9\n").encode("utf-8"))]),
    "two_members": _zip([("f.csv", HEADER.encode()), ("g.csv", HEADER.encode())]),
    "no_member": _zip([]),
    "html": b"<html>503</html>",
    "missing": None,
}


@pytest.fixture(scope="module")
def edge_archives(spark):
    rows = [(f"file:///{k}-2024-01.zip", 2024, 1, v) for k, v in EDGE_FILES.items()]
    return spark.createDataFrame(rows, "uri string, ano_ref int, semestre_ref int, content binary")


def test_edge_file_statuses(spark, edge_archives):
    staged = arc.stage_archives(edge_archives)
    status = {r["uri"].split("///")[1].rsplit("-2024", 1)[0]: r for r in arc.file_statuses(staged).collect()}
    assert status["good"]["loaded"] and status["good"]["n_rows"] == 3
    assert status["reordered"]["loaded"] and status["header_only"]["n_rows"] == 0
    assert status["latin1"]["status"] == "bad_encoding" and not status["latin1"]["loaded"]
    assert status["surplus"]["status"] == "ok" and not status["surplus"]["loaded"]
    assert status["two_members"]["status"] == "member_count" and status["two_members"]["members"] == 2
    assert status["no_member"]["status"] == "member_count" and status["no_member"]["members"] == 0
    assert status["html"]["status"] == "not_zip" and status["missing"]["status"] == "missing"
    records = arc.loaded_records(staged)
    assert records.where(F.col("uri").contains("surplus")).count() == 0
    good = {
        r["row_number"]: r["fields"]
        for r in records.where(F.col("uri").contains("good")).collect()
    }
    assert good[1]["Bairro"] == "CENTRO; NORTE" and good[1]["Estado - Sigla"] == "SP"
    assert good[2]["Bairro"] == 'VILA "A"\nB' and good[2]["Valor de Venda"] is None
    assert good[3]["Bairro"] is None and good[3]["Data da Coleta"] is None


def test_union_by_name_ignores_column_order(spark):
    from aferir.operators.columns import union_by_name

    # Made-up rows in two column orders, one side lacking a column.
    a = spark.createDataFrame([("SP", "1"), ("RJ", None)], "uf string, preco string")
    b = spark.createDataFrame([("2", "MG", "x")], "preco string, uf string, extra string")
    rows = union_by_name([a, b]).collect()
    assert [tuple(r) for r in rows] == [("SP", "1", None), ("RJ", None, None), ("MG", "2", "x")]


def test_publication_delay(spark, folder, expected):
    import datetime as dt
    import math

    published = {
        r["uri"]: r["published_at"]
        for r in pq.read_table(f"{folder}/survey_archives.parquet").to_pylist()
    }
    rows = {(r["ano_ref"], r["semestre_ref"]): r for r in jobs.publication_delay_by_period(spark, folder).collect()}
    periods = {(e[0], e[1]) for e in expected.values()}
    assert set(rows) == periods
    for period in periods:
        files = [(u, e) for u, e in expected.items() if (e[0], e[1]) == period]
        loaded = [published[u] for u, e in files if e[5] is not None and published[u] is not None]
        r = rows[period]
        assert r["files"] == len(files)
        assert r["loaded"] == sum(1 for _, e in files if e[5] is not None)
        year, half = period
        end = dt.datetime(year + (half == 2), 1 if half == 2 else 7, 1, tzinfo=dt.timezone.utc)
        if loaded:
            first = min(loaded)
            assert r["delay_days"] == math.floor((first - end).total_seconds() / 86400)
            later = sum(1 for u, _ in files if published[u] is not None and published[u] > first)
            assert r["later_files"] == later
        else:
            assert r["delay_days"] is None and r["later_files"] == 0


def test_tag_period_matches_listing(spark, folder, expected):
    rows = jobs.tag_period(spark, folder).collect()
    assert len(rows) == sum(len(e[5]) for e in expected.values() if e[5] is not None)
    assert all((r["ano_ref"], r["semestre_ref"]) == (r["listed_ano"], r["listed_semestre"]) for r in rows)
