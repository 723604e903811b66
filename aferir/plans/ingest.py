"""Ingest jobs over the published survey archives (``survey_archives``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aferir.columns import PERIOD_COLUMNS, RECORD_COLUMNS, STACKED_COLUMNS
from aferir.operators.columns import tag_period_from_path
from aferir.session import read_table, run_dir
from aferir.sources import archives as arc
from aferir.sources import changes, ingest

DEFAULT_START, DEFAULT_END = 2019, 2025

# Files to fetch for 2019-2025, plus a null-uri marker for half-years without a file.
SCAN_PERIOD_RANGE_SQL = f"""
WITH p AS (SELECT CAST(y AS INT) AS ano_ref, CAST(h AS INT) AS semestre_ref
           FROM range({DEFAULT_START}, {DEFAULT_END} + 1) t(y), (VALUES (1), (2)) s(h))
SELECT ano_ref, semestre_ref, uri FROM survey_archives
WHERE ano_ref BETWEEN {DEFAULT_START} AND {DEFAULT_END}
UNION ALL
SELECT ano_ref, semestre_ref, NULL FROM p
WHERE NOT EXISTS (SELECT 1 FROM survey_archives a
                  WHERE a.ano_ref = p.ano_ref AND a.semestre_ref = p.semestre_ref)
"""


def scan_period_range(
    spark: SparkSession, data_dir: str, start_year: int = DEFAULT_START, end_year: int = DEFAULT_END
) -> DataFrame:
    """Manifest of the files to fetch for an inclusive year range."""
    listing = read_table(spark, data_dir, "survey_archives")
    return ingest.period_manifest(spark, listing, start_year, end_year)


def scan_zipped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archive's single CSV member as text, or why it cannot be read."""
    return arc.archive_texts(read_table(spark, data_dir, "survey_archives"))


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every archive that parses whole, as (uri, row_number, fields)."""
    staged = arc.stage_archives(read_table(spark, data_dir, "survey_archives"))
    return arc.loaded_records(staged).select("uri", "row_number", "fields")


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each readable archive's header against the publisher's usual columns."""
    staged = arc.stage_archives(read_table(spark, data_dir, "survey_archives"))
    return arc.header_drift(arc.file_statuses(staged))


def _statuses(spark: SparkSession, data_dir: str, start_year: int, end_year: int) -> DataFrame:
    archives = read_table(spark, data_dir, "survey_archives").where(
        ingest.in_range(start_year, end_year)
    )
    return arc.file_statuses(arc.stage_archives(archives))


def load_report(
    spark: SparkSession, data_dir: str, start_year: int = DEFAULT_START, end_year: int = DEFAULT_END
) -> DataFrame:
    """Per-file outcome of an ingest over the range (returned even if none loads)."""
    return ingest.load_report(_statuses(spark, data_dir, start_year, end_year))


def period_coverage(
    spark: SparkSession, data_dir: str, start_year: int = DEFAULT_START, end_year: int = DEFAULT_END
) -> DataFrame:
    """Per half-year of the range: files, loaded, failed, rows loaded and coverage."""
    statuses = _statuses(spark, data_dir, start_year, end_year)
    return ingest.coverage(spark, statuses, start_year, end_year)


def ingest_periods(
    spark: SparkSession,
    data_dir: str,
    start_year: int = DEFAULT_START,
    end_year: int = DEFAULT_END,
    on_error: str = "skip",
) -> DataFrame:
    """Ingest the range into Parquet partitioned by period, skipping failed files
    (``on_error="raise"`` stops at the first); return the stacked rows read back.

    The per-file report is written beside the rows in ``_load_report``.
    """
    out = run_dir(spark, "ingest_periods")
    result = ingest.ingest_periods(
        read_table(spark, data_dir, "survey_archives"),
        start_year,
        end_year,
        f"{out}/rows",
        on_error=on_error,
    )
    result.report.write.mode("overwrite").parquet(f"{out}/_load_report")
    return result.rows


def scan_fail_fast(
    spark: SparkSession, data_dir: str, start_year: int = DEFAULT_START, end_year: int = 2022
) -> DataFrame:
    """Ingest the range strictly: a file that does not load stops the run, after a report of
    every file is written, so a partial dataset is never taken for a complete one."""
    rows = ingest_periods(spark, data_dir, start_year, end_year, on_error="raise")
    return rows.select(*STACKED_COLUMNS)


def tag_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged records of every loaded archive with the period tags of their file
    taken from its name (``...-YYYY-0S...``), against the listed tags."""
    staged = arc.stage_archives(read_table(spark, data_dir, "survey_archives"))
    records = arc.loaded_records(staged).select(
        "uri", "row_number", F.col("ano_ref").alias("listed_ano"),
        F.col("semestre_ref").alias("listed_semestre"),
    )
    return tag_period_from_path(records, "uri")


# Logged ingest attempts per published file, and whether it still needs ingesting.
INGEST_ATTEMPTS_REPORT_SQL = """
WITH e AS (SELECT run_id, uri, status, started_at, finished_at, message, count(*) AS copies
           FROM ingest_log GROUP BY ALL),
f AS (SELECT uri, count(*) AS attempts,
             count(*) FILTER (WHERE status = 'ok') AS ok_attempts,
             count(*) FILTER (WHERE status = 'failed') AS failed_attempts,
             count(*) FILTER (WHERE status = 'started') AS unfinished_attempts,
             sum(copies - 1) AS duplicate_entries,
             arg_max(status, (started_at, status)) AS last_status,
             max(started_at) AS last_started_at
      FROM e GROUP BY uri)
SELECT a.uri, a.ano_ref, a.semestre_ref, coalesce(attempts, 0) AS attempts,
       coalesce(ok_attempts, 0) AS ok_attempts, coalesce(failed_attempts, 0) AS failed_attempts,
       coalesce(unfinished_attempts, 0) AS unfinished_attempts,
       coalesce(duplicate_entries, 0) AS duplicate_entries, last_status, last_started_at,
       coalesce(ok_attempts, 0) = 0 AS needs_ingest
FROM survey_archives a LEFT JOIN f USING (uri)
"""


def ingest_attempts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published file: logged attempts, failures, unfinished attempts,
    duplicate log entries, last status, and whether it still needs ingesting."""
    return ingest.attempt_summary(
        read_table(spark, data_dir, "ingest_log"), read_table(spark, data_dir, "survey_archives")
    )


def publication_delay_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per half-year: how long after the period ended its first loadable file was
    published, and how many files followed it."""
    archives = read_table(spark, data_dir, "survey_archives")
    statuses = arc.file_statuses(arc.stage_archives(archives))
    return ingest.publication_delay(statuses, archives)


def ingest_changed_files(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Load the files that are new, replaced or not yet ingested, by the published listings
    and the log of earlier runs, into the dataset at ``path`` (default: a fresh one).

    Returns the rows loaded by this run; every attempt is logged in the dataset.
    """
    files = changes.current_files(
        read_table(spark, data_dir, "survey_archives"), read_table(spark, data_dir, "archive_updates")
    )
    log = read_table(spark, data_dir, "ingest_log")
    done = changes.ingest_changed_files(files, log, path or run_dir(spark, "ingest_changed_files"))
    return done.rows.select("uri", *PERIOD_COLUMNS, *RECORD_COLUMNS)


def file_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that the publisher withdrew from or added to files it published again."""
    return changes.revised_records(
        read_table(spark, data_dir, "survey_archives"), read_table(spark, data_dir, "archive_updates")
    )


def ingest_url_template(
    spark: SparkSession,
    listing: DataFrame,
    template: str,
    start_year: int = DEFAULT_START,
    end_year: int = DEFAULT_END,
    on_error: str = "skip",
    path: str | None = None,
) -> DataFrame:
    """Ingest every listed file of a year range from its place in an address template.

    ``listing`` names the files (``uri`` ending in ``-l<lot>.zip``, ``ano_ref``,
    ``semestre_ref``); ``template`` holds ``{ano}``, ``{semestre}`` and ``{lote}``.
    """
    lots = listing.where(ingest.in_range(start_year, end_year)).select(
        *PERIOD_COLUMNS, F.regexp_extract("uri", r"-l([^/]*)\.zip$", 1).alias("lote")
    )
    done = ingest.ingest_template(template, lots, path or run_dir(spark, "ingest_url_template"), on_error)
    return done.rows.select(*RECORD_COLUMNS, *PERIOD_COLUMNS)
