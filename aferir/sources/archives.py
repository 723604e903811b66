"""Opening published survey archives on executors, one task per archive."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aferir.columns import PERIOD_COLUMNS, SOURCE_COLUMNS, plain_name
from aferir.operators.columns import tag_period_from_path
from aferir.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from aferir.sources import readers
from aferir.session import checkpointed

# Executors unpickle the reader functions by value, so they need no installed copy
# of this package.
cloudpickle.register_pickle_by_value(readers)

TEXT_DDL = "uri string, members int, status string, text string"
STAGED_DDL = (
    "uri string, ano_ref int, semestre_ref int, kind string, row_number bigint, "
    "fields map<string,string>, members int, status string, header array<string>, "
    "loaded boolean, n_rows bigint, error string"
)
FETCH_DDL = "uri string, ano_ref int, semestre_ref int, content binary, error string"


def one_task_per_file(files: DataFrame) -> DataFrame:
    """Spread files over as many partitions as there are files.

    A ZIP archive cannot be split, so the file is the unit of parallelism. Files are dealt out
    in turn, which reads their contents once; only their number comes back to the driver.
    """
    return files.repartition(max(files.select("uri").count(), 1))


def archive_texts(archives: DataFrame) -> DataFrame:
    """One row per archive: member count, status ('missing', 'not_zip',
    'member_count', 'bad_encoding' or 'ok') and, when ok, the member's text."""
    return one_task_per_file(archives.select("uri", "content")).mapInArrow(
        readers.archive_texts, TEXT_DDL
    )


def stage_archives(archives: DataFrame) -> DataFrame:
    """Parse every archive once and checkpoint the result in the shared folder.

    Output rows are 'record' rows (``row_number``, ``fields``) and one 'file' row
    per archive (``members``, ``status``, ``header``, ``loaded``, ``n_rows``,
    ``error``); see ``readers.stage_archives``. The checkpoint lets the statuses
    and the records be read separately without parsing twice, and cuts lineage
    back to the raw bytes.
    """
    files = archives.select(
        "uri",
        F.col("ano_ref").cast("int").alias("ano_ref"),
        F.col("semestre_ref").cast("int").alias("semestre_ref"),
        "content",
    )
    staged = one_task_per_file(files).mapInArrow(readers.stage_archives, STAGED_DDL)
    return checkpointed(staged)


def stage_addresses(manifest: DataFrame, open_address: Callable = readers.open_uri) -> DataFrame:
    """Fetch and parse every file of a manifest (``uri``, ``ano_ref``, ``semestre_ref``), one
    task per file, and checkpoint the result: the rows of ``stage_archives``.

    Each address is read once; no file passes through a table cell. ``open_address`` turns an
    address into an open binary file.
    """
    files = manifest.select(
        "uri",
        F.col("ano_ref").cast("int").alias("ano_ref"),
        F.col("semestre_ref").cast("int").alias("semestre_ref"),
    )
    return checkpointed(one_task_per_file(files).mapInArrow(readers.stage_addresses(open_address), STAGED_DDL))


def file_statuses(staged: DataFrame) -> DataFrame:
    """The per-file rows of a staged parse."""
    return staged.where(F.col("kind") == "file").select(
        "uri", "ano_ref", "semestre_ref", "members", "status", "header", "loaded", "n_rows", "error"
    )


def loaded_records(staged: DataFrame, loaded: int | None = None) -> DataFrame:
    """Records of the files that loaded whole; records of failed files are dropped.

    The semi join's right side has one row per loaded file. It is broadcast when
    that count (``loaded`` if already known, else counted) is small enough, so
    records are not shuffled by file.
    """
    ok = file_statuses(staged).where(F.col("loaded")).select("uri")
    if loaded is None:
        ok = broadcast_if_small(ok)
    elif loaded <= BROADCAST_MAX_ROWS:
        ok = F.broadcast(ok)
    return staged.where(F.col("kind") == "record").join(ok, "uri", "left_semi")


def summary(staged: DataFrame) -> tuple[int, int, list[str]]:
    """Files, files loaded, and the header names of the loaded files (the
    publisher's columns in their usual order, then any other name sorted), from
    one aggregation over the per-file rows. Only counts and names reach the driver."""
    loaded = F.col("loaded")
    row = file_statuses(staged).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(loaded).alias("loaded"),
        F.array_distinct(F.flatten(F.collect_set(F.when(loaded, F.col("header"))))).alias("names"),
    ).first()
    seen = set(row["names"] or [])
    names = list(SOURCE_COLUMNS) + sorted(seen - set(SOURCE_COLUMNS))
    return row["files"], row["loaded"], names


def header_names(staged: DataFrame) -> list[str]:
    """Header names of the loaded files (see ``summary``)."""
    return summary(staged)[2]


def stack_records(records: DataFrame, names: list[str], tags: Sequence[str] = PERIOD_COLUMNS) -> DataFrame:
    """Turn staged records into columns aligned by header name (union by name):
    one string column per stored name, null where a file lacks the column; then the
    ``tags`` of the file, by default its period. Spellings that share a stored name (``Municipio`` and
    ``Município``) fill one column."""
    spellings: dict[str, list[str]] = {}
    for name in names:
        spellings.setdefault(plain_name(name), []).append(name)
    return records.select(
        *[
            F.coalesce(*[F.col("fields").getItem(n) for n in same]).alias(stored)
            for stored, same in spellings.items()
        ],
        *tags,
    )


def header_drift(statuses: DataFrame, expected=SOURCE_COLUMNS) -> DataFrame:
    """For each readable archive (status 'ok'), its header against ``expected``:
    missing names (expected order), extra names (file order), and whether the
    expected names present appear out of their expected relative order."""
    exp = F.array(*[F.lit(c) for c in expected])
    header = F.col("header")
    present_in_file_order = F.filter(header, lambda h: F.array_contains(exp, h))
    present_in_expected_order = F.filter(exp, lambda e: F.array_contains(header, e))
    return statuses.where(F.col("status") == "ok").select(
        "uri",
        "ano_ref",
        "semestre_ref",
        "header",
        F.filter(exp, lambda e: ~F.array_contains(header, e)).alias("missing"),
        F.filter(header, lambda h: ~F.array_contains(exp, h)).alias("extra"),
        (present_in_file_order != present_in_expected_order).alias("reordered"),
    )


def read_archive_folder(spark, folder: str, pattern: str = "*.zip") -> DataFrame:
    """Archives already downloaded to ``folder`` (files matching ``pattern``) as
    (``uri``, ``ano_ref``, ``semestre_ref``, ``content``), the period read from a
    file name of the form ``...-YYYY-0S...``; files whose names carry no period get
    null tags. Spark's binary file source holds each file's bytes in one row, so
    this suits archives up to a few hundred megabytes."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select(F.col("path").alias("uri"), "content")
    )
    return tag_period_from_path(files, "uri").select("uri", "ano_ref", "semestre_ref", "content")


def fetch_archives(manifest: DataFrame) -> DataFrame:
    """Download every file of a manifest (``uri``, ``ano_ref``, ``semestre_ref``) in
    parallel, one task per file; failures are reported per file in ``error``."""
    files = manifest.where(F.col("uri").isNotNull()).select(
        "uri",
        F.col("ano_ref").cast("int").alias("ano_ref"),
        F.col("semestre_ref").cast("int").alias("semestre_ref"),
    )
    return one_task_per_file(files).mapInArrow(readers.fetch_uris, FETCH_DDL)
