"""Published files that changed: which to load again, and what their editions differ in."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aferir.columns import OPTIONAL_COLUMNS, RECORD_COLUMNS, plain_name
from aferir.operators.joins import broadcast_if_small
from aferir.sinks import versions
from aferir.sources import archives as arc

FILE_COLUMNS = ["uri", "ano_ref", "semestre_ref", "published_at", "content"]


def _stacked(staged: DataFrame, tags: list[str]) -> DataFrame:
    """Records of the loaded files with ``tags`` and always the same columns."""
    known = [name for name in arc.header_names(staged) if plain_name(name) in RECORD_COLUMNS]
    rows = arc.stack_records(arc.loaded_records(staged), [*dict.fromkeys([*known, *OPTIONAL_COLUMNS])], tags)
    return rows.select(*tags, *RECORD_COLUMNS)


def current_files(listed: DataFrame, updates: DataFrame) -> DataFrame:
    """Every published file once: from ``updates`` where it is listed there, else from
    ``listed``. Both have a unique ``uri``."""
    updated = updates.select(*FILE_COLUMNS)
    kept = listed.select(*FILE_COLUMNS).join(broadcast_if_small(updated.select("uri")), "uri", "left_anti")
    return kept.unionByName(updated)


def due_files(files: DataFrame, attempts: DataFrame) -> DataFrame:
    """The files without a successful attempt at their current edition.

    ``attempts`` needs ``uri``, ``status`` and ``started_at``. An attempt counts for editions
    published up to its start, and for the edition that it names in ``published_at``, if it
    has that column; a file without a publication date is done after any success.
    """
    reached = F.greatest("started_at", "published_at") if "published_at" in attempts.columns else F.col("started_at")
    done = attempts.where(F.col("status") == "ok").groupBy("uri").agg(F.max(reached).alias("reached"))
    return (
        files.join(broadcast_if_small(done), "uri", "left")
        .where("reached is null or reached < published_at")
        .select(*files.columns)
    )


@dataclass
class ChangedFiles:
    """What an incremental ingest did: the ``rows`` it loaded and one ``report`` row per file
    that was due."""

    rows: DataFrame
    report: DataFrame


def ingest_changed_files(files: DataFrame, log: DataFrame, path: str) -> ChangedFiles:
    """Load the files that are new, replaced or not yet ingested into the dataset at ``path``.

    ``files`` are the current ones (``FILE_COLUMNS``), ``log`` holds attempts made elsewhere;
    the dataset remembers its own. A file loads whole, and its rows then replace its earlier
    ones; a file that fails is reported, keeps its earlier rows and stays due. Other files are
    not read. Nothing due, or nothing loading, is no error. All files change in one step.
    """
    spark = files.sparkSession
    started = datetime.now(timezone.utc)
    attempts = versions.file_attempts(spark, path).unionByName(
        log.select("uri", "status", "started_at"), allowMissingColumns=True
    )
    due = due_files(files, attempts)
    staged = arc.stage_archives(due)
    rows = _stacked(staged, ["uri", "ano_ref", "semestre_ref"])
    outcome = arc.file_statuses(staged).join(due.select("uri", "published_at"), "uri")
    report = outcome.select(
        "uri",
        "published_at",
        F.when(F.col("loaded"), "ok").otherwise("failed").alias("status"),
        F.lit(started).alias("started_at"),
        F.lit(datetime.now(timezone.utc)).alias("finished_at"),
        "n_rows",
        F.col("error").alias("message"),
    )
    version = versions.store_files(rows, report, path)
    return ChangedFiles(
        rows=versions.read_files(spark, path, rows.schema, version),
        report=versions.file_attempts(spark, path).where(F.col("version") == version),
    )


def revised_records(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Records whose number of copies differs between two editions of a file.

    Both inputs list files as ``uri``, ``ano_ref``, ``semestre_ref`` and ``content``; files
    that load in both are compared. One row per file and distinct record: ``uri``,
    ``copies_before``, ``copies_after`` and the record's columns. Records are equal if all
    fields are, null equal to null, and a column that a file lacks is null.
    """

    def records(edition: DataFrame, other: DataFrame) -> tuple[DataFrame, DataFrame]:
        shared = edition.join(broadcast_if_small(other.where("content is not null").select("uri")), "uri", "left_semi")
        staged = arc.stage_archives(shared)
        return arc.file_statuses(staged).where("loaded").select("uri"), _stacked(staged, ["uri"])

    loaded_before, before = records(earlier, later)
    loaded_after, after = records(later, earlier)
    both = broadcast_if_small(loaded_before.join(loaded_after, "uri"))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    counted = before.withColumns({"before": one, "after": none})
    counted = counted.unionByName(after.withColumns({"before": none, "after": one}))
    copies = counted.join(both, "uri", "left_semi").groupBy("uri", *RECORD_COLUMNS).agg(
        F.sum("before").alias("copies_before"), F.sum("after").alias("copies_after")
    )
    return copies.where("copies_before != copies_after").select("uri", "copies_before", "copies_after", *RECORD_COLUMNS)
