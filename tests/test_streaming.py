"""Streaming jobs: the final state equals the batch result, and a stopped and
restarted stream neither repeats nor loses rows."""

import glob
import os
import shutil

import pytest

from aferir.plans import profiling
from aferir.session import read_table, run_dir
from aferir.streaming import jobs
from tests.compare import compare_with_sql


def test_null_profile_stream(spark, sf01):
    compare_with_sql(jobs.stream_null_profile(spark, sf01), profiling.NULL_PROFILE_SQL, sf01)


def test_period_counts_stream(spark, sf01):
    compare_with_sql(jobs.stream_period_counts(spark, sf01), jobs.MONTHLY_FUEL_COUNTS_SQL, sf01)


def _landing(spark, sf01, order):
    """Survey rows landed as one file per year, in the given year order."""
    raw = read_table(spark, sf01, "survey_rows")
    local = run_dir(spark, "test_landing").replace("file:", "")
    os.makedirs(f"{local}/in")
    year = raw.data_da_coleta.substr(-4, 4)
    for i, y in enumerate(order):
        raw.where(year == str(y)).coalesce(1).write.parquet(f"{local}/staging/{y}")
        for f in glob.glob(f"{local}/staging/{y}/*.parquet"):
            shutil.move(f, f"{local}/in/{i:02d}-{y}.parquet")
    rest = raw.where(~year.isin([str(y) for y in order]) | year.isNull())
    rest.coalesce(1).write.parquet(f"{local}/staging/rest")
    for f in glob.glob(f"{local}/staging/rest/*.parquet"):
        shutil.move(f, f"{local}/in/99-rest.parquet")
    return f"{local}/in"


def test_running_aggregates_over_many_batches_fold_late_rows(spark, sf01):
    # Newest years land first, so older months arrive after later ones.
    folder = _landing(spark, sf01, [2025, 2024, 2023, 2022, 2021, 2020, 2019])
    counts = jobs.stream_period_counts(spark, folder, pattern="*.parquet", files_per_batch=1)
    compare_with_sql(counts, jobs.MONTHLY_FUEL_COUNTS_SQL, sf01)
    nulls = jobs.stream_null_profile(spark, folder, pattern="*.parquet", files_per_batch=2)
    compare_with_sql(nulls, profiling.NULL_PROFILE_SQL, sf01)


def test_archive_stream_ingests_each_file_once(spark, tmp_path):
    import zipfile as zf_module
    import io

    def archive(text):
        buf = io.BytesIO()
        with zf_module.ZipFile(buf, "w") as zf:
            zf.writestr("a.csv", text.encode("utf-8"))
        return buf.getvalue()

    # Made-up archives landing in two waves; one has a surplus field and fails.
    header = "Estado - Sigla;Produto;Valor de Venda\n"
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "ca-2024-01.zip").write_bytes(archive(header + "SP;GNV;4,1\nRJ;ETANOL;3,9\n"))
    (landing / "ca-2024-02.zip").write_bytes(archive(header + "MG;DIESEL;5,0\n"))
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    jobs.ingest_archive_stream(spark, str(landing), out, checkpoint, files_per_batch=1)
    (landing / "ca-2025-01.zip").write_bytes(archive(header + "BA;GNV;4,4\n"))
    (landing / "ca-2025-02.zip").write_bytes(archive(header + "PE;GNV;4,4;x\n"))
    jobs.ingest_archive_stream(spark, str(landing), out, checkpoint, files_per_batch=1)
    jobs.ingest_archive_stream(spark, str(landing), out, checkpoint, files_per_batch=1)
    rows = jobs.ingested_rows(spark, out)
    got = sorted((r["estado_sigla"], r["ano_ref"], r["semestre_ref"]) for r in rows.collect())
    assert got == [("BA", 2025, 1), ("MG", 2024, 2), ("RJ", 2024, 1), ("SP", 2024, 1)]
    report = spark.read.parquet(f"{out}/report").collect()
    assert len(report) == 4 and sum(1 for r in report if not r["loaded"]) == 1
