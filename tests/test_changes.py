"""Incremental ingest, revisions and ingest from an address template, against a plain reading
of every archive. Small archives are made up for the tests."""

import io
import uuid
import zipfile
from collections import Counter
from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest

from aferir.columns import OPTIONAL_COLUMNS, SOURCE_COLUMNS
from aferir.plans import ingest as jobs
from aferir.session import read_table
from aferir.sinks import versions
from aferir.sources import changes, readers
from tests.test_sources import brute_force

HEADERS = [*SOURCE_COLUMNS, *OPTIONAL_COLUMNS]
ROWS = "uri string, ano_ref int, semestre_ref int, published_at timestamp, content binary"
NO_LOG = "uri string, status string, started_at timestamp"


@pytest.fixture(scope="module", params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def records(frame: pd.DataFrame) -> list[tuple]:
    """The records of a file, in the library's columns."""
    rows = frame.reindex(columns=HEADERS).astype(object)
    return [tuple(row) for row in rows.where(rows.notna(), None).itertuples(index=False)]


def archive(*prices: str) -> bytearray:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as file:
        file.writestr("a.csv", "Produto;Valor de Venda\n" + "".join(f"GNV;{price}\n" for price in prices))
    return bytearray(out.getvalue())


def test_due_files_are_loaded(spark, folder):
    files = {}
    for name in ("survey_archives", "archive_updates"):
        published = {row["uri"]: row["published_at"] for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()}
        files |= {uri: (*row[:2], published[uri], row[5]) for uri, row in brute_force(folder, name).items()}
    done = {}
    for entry in pq.read_table(f"{folder}/ingest_log.parquet").to_pylist():
        if entry["status"] == "ok" and entry["started_at"]:
            done[entry["uri"]] = max(entry["started_at"], done.get(entry["uri"], entry["started_at"]))
    expected = Counter()
    for uri, (year, half, published, frame) in files.items():
        is_done = uri in done and (published is None or done[uri] >= published)
        if not is_done and frame is not None:
            expected.update((uri, year, half, *record) for record in records(frame))
    assert expected
    assert Counter(tuple(row) for row in jobs.ingest_changed_files(spark, folder).collect()) == expected


def test_files_are_swapped_and_failed_ones_stay_due(spark, tmp_path):
    old, new = datetime(2024, 1, 1), datetime(2031, 1, 1)
    path = f"{tmp_path}/stored"
    log = spark.createDataFrame([("known", "ok", old), ("broken", "started", old)], NO_LOG)
    first = [
        ("known", 2023, 1, datetime(2023, 7, 1), archive("1,0")),
        ("revised", 2023, 1, old, archive("2,0", "2,0")),
        ("broken", 2023, 2, old, archive("3,0")),
    ]
    done = changes.ingest_changed_files(spark.createDataFrame(first, ROWS), log, path)
    assert {row["uri"]: row["n_rows"] for row in done.report.collect()} == {"revised": 2, "broken": 1}
    second = [
        first[0],
        ("revised", 2023, 1, new, archive("2,5")),
        ("broken", 2023, 2, new, bytearray(b"<html>")),
        ("gone", 2023, 2, None, None),
    ]
    files = spark.createDataFrame(second, ROWS)
    done = changes.ingest_changed_files(files, log, path)
    assert {row["uri"]: row["status"] for row in done.report.collect()} == {
        "revised": "ok", "broken": "failed", "gone": "failed",
    }
    stored = versions.read_files(spark, path, done.rows.schema).select("uri", "valor_de_venda").collect()
    assert sorted(map(tuple, stored)) == [("broken", "3,0"), ("revised", "2,5")]
    again = changes.ingest_changed_files(files, log, path)
    assert {row["uri"] for row in again.report.collect()} == {"broken", "gone"}
    assert again.rows.count() == 0
    assert versions.read_files(spark, path, done.rows.schema).count() == 2
    assert versions.file_attempts(spark, path).count() == 7


def test_revisions_match_a_difference_of_counts(spark, folder):
    before, after = (brute_force(folder, name) for name in ("survey_archives", "archive_updates"))
    expected = Counter()
    for uri in before.keys() & after.keys():
        if before[uri][5] is not None and after[uri][5] is not None:
            old, new = Counter(records(before[uri][5])), Counter(records(after[uri][5]))
            expected.update((uri, old[r], new[r], *r) for r in old.keys() | new.keys() if old[r] != new[r])
    assert expected
    assert Counter(tuple(row) for row in jobs.file_revision_changes(spark, folder).collect()) == expected


@pytest.fixture
def published(spark, sf01, tmp_path):
    """The archives of the tables as files, and an opener that leaves a mark per download."""
    (tmp_path / "files").mkdir()
    (tmp_path / "marks").mkdir()
    for row in read_table(spark, sf01, "survey_archives").select("uri", "content").collect():
        if row["content"] is not None:
            (tmp_path / "files" / row["uri"].rsplit("/", 1)[-1]).write_bytes(row["content"])
    marks = f"{tmp_path}/marks"

    def open_marked(uri):
        name = uri.rsplit("/", 1)[-1]
        open(f"{marks}/{name}.{uuid.uuid4().hex}", "w").close()
        return open(uri.removeprefix("file://"), "rb")

    return tmp_path, open_marked


def test_a_download_beyond_the_spool_is_read_whole(tmp_path, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(readers, "SPOOL_BYTES", 100)
    (tmp_path / "a.zip").write_bytes(archive(*map(str, range(20_000))))
    files = pa.RecordBatch.from_pydict({"uri": [f"file://{tmp_path}/a.zip"], "ano_ref": [2024], "semestre_ref": [1]})
    *_, last = readers.stage_addresses()(iter([files]))
    assert last.column("n_rows").to_pylist() == [20_000]
