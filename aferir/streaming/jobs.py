"""Streaming jobs over survey rows arriving as Parquet files.

Each job keeps its progress (offsets, state, and for the load a per-batch
ledger) in a checkpoint folder inside the shared folder, so a stopped or failed
query resumes where it left off. The jobs here run with ``availableNow``: they
process every file present and stop, which is also how a scheduled incremental
load runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from aferir.columns import CLEAN_COLUMNS
from aferir.functions import month_start
from aferir.operators.clean import clean_prices, parse_survey_rows
from aferir.operators.columns import missing_value, tag_period_from_path
from aferir.plans.cleaning import CLEAN_ROWS_SQL
from aferir.plans.loading import working_target
from aferir.session import checkpointed, run_dir
from aferir.sinks import target as tgt
from aferir.sinks.tables import ensure_table
from aferir.sources import archives as arc


def survey_stream(
    spark: SparkSession, folder: str, pattern: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``folder``, with the schema read once from the files present.

    With a ``pattern``, only what matches it inside the folder is read: files, or folders
    that hold the files of a table."""
    # In braces any name is a pattern, which may match a single file too.
    path = f"{folder.rstrip('/')}/{{{pattern}}}" if pattern else folder
    stream = spark.readStream
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.schema(spark.read.parquet(path).schema).parquet(path)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


class AppendWithIds:
    """``foreachBatch`` function: clean a micro-batch and append it to the target
    with ids after the current maximum, exactly once per batch.

    A micro-batch of the file source is a narrow scan of fixed files (a replay
    reads the same files), so its rows are numbered in place without a copy.
    Before appending, the batch's first id and row count go to a ledger entry
    keyed by the batch id. A replayed batch (after a failure between the append
    and the checkpoint commit) finds its ledger entry; if its id range is already
    in the target it is skipped, otherwise it is appended with the same ids.
    """

    LEDGER = StructType(
        [
            StructField("batch", LongType()),
            StructField("first_id", LongType()),
            StructField("n", LongType()),
            StructField("rows", StringType()),  # folder with the numbered rows
        ]
    )

    def __init__(self, table: str, ledger: str):
        self.table = table
        self.ledger = ledger

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ledger = spark.read.schema(self.LEDGER).parquet(self.ledger)
        entry = ledger.where(F.col("batch") == batch_id).first()
        if entry is None:
            last = tgt.max_id(spark, self.table)
            load = tgt.prepare_load(clean_prices(batch, strict=False), last)
            stored = f"{self.ledger}_rows/{uuid.uuid4().hex}"
            load.rows.write.parquet(stored)
            entry = (batch_id, last + 1, load.top_id - last, stored)
            spark.createDataFrame([entry], self.LEDGER).write.mode("append").parquet(self.ledger)
        else:
            # A replay: the earlier attempt may have inserted all, some or none of the rows.
            _, first, n, stored = entry
            spark.catalog.refreshTable(self.table)
            present = spark.table(self.table).where(F.col("id").between(first, first + n - 1)).select("id")
            rows = checkpointed(spark.read.parquet(stored).join(present, "id", "left_anti"))
            if rows.isEmpty():
                return
            load = tgt.Load(rows, first + n - 1)
        if load.top_id >= entry[1]:
            tgt.append(spark, self.table, load)


def open_ledger(spark: SparkSession, table: str, ledger: str) -> AppendWithIds:
    """The batch function of a streaming load, with its ledger created if absent."""
    ensure_table(spark, ledger, AppendWithIds.LEDGER)
    return AppendWithIds(table, ledger)


def stream_clean_append(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean survey rows as they arrive and append them to the target with serial
    ids; return every row appended by this stream.

    ``target`` is a target table name; by default a copy of the given
    ``fuel_prices`` in a fresh folder. Restarting with the same ``checkpoint``
    resumes without repeating or losing rows.
    """
    name = working_target(spark, data_dir, target)
    base = tgt.max_id(spark, name)
    checkpoint = checkpoint or f"{run_dir(spark, 'stream_clean_append')}/checkpoint"
    stream = survey_stream(spark, data_dir, "survey_rows.parquet", files_per_batch)
    writer = stream.writeStream.foreachBatch(open_ledger(spark, name, f"{checkpoint}/_ledger"))
    _run(writer, checkpoint)
    return tgt.target_rows(spark, name).where(F.col("id") > base)


def running_null_profile(parsed: DataFrame) -> DataFrame:
    """Streaming aggregate: total rows and missing values per column (one row)."""
    return parsed.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(missing_value(parsed, c)).alias(c) for c in parsed.columns],
    )


def _longer_profile(counts: DataFrame, columns) -> DataFrame:
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).alias("nulls"),
                        F.col("rows").alias("rows"),
                    )
                    for c in columns
                ]
            )
        )
    )


def stream_null_profile(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    checkpoint: str | None = None,
    pattern: str | None = "survey_rows.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep running missing-value counts per clean column while rows stream in from
    the files of ``data_dir`` matching ``pattern``.

    The state is one row of counters; after each batch the fourteen-row profile
    replaces the result table at ``out``, which is returned.
    """
    base = run_dir(spark, "stream_null_profile")
    out = out or f"{base}/profile"
    checkpoint = checkpoint or f"{base}/checkpoint"
    parsed = parse_survey_rows(survey_stream(spark, data_dir, pattern, files_per_batch))
    counts = running_null_profile(parsed)

    def publish(batch: DataFrame, batch_id: int) -> None:
        _longer_profile(batch, CLEAN_COLUMNS).write.mode("overwrite").parquet(out)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return spark.read.parquet(out).select("column_name", "nulls", "rows")


# Rows and mean price per survey month and fuel over all clean rows.
MONTHLY_FUEL_COUNTS_SQL = f"""
SELECT CAST(date_trunc('month', data_coleta) AS DATE) AS month, produto, count(*) AS rows,
       avg(valor_venda) AS avg_price
FROM ({CLEAN_ROWS_SQL}) c GROUP BY ALL
"""


def stream_period_counts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    checkpoint: str | None = None,
    pattern: str | None = "survey_rows.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep running row counts and mean prices per survey month and fuel while
    clean rows stream in from the files of ``data_dir`` matching ``pattern``. No
    watermark: a late row still updates its own month.

    The state holds one (count, sum) per (month, fuel), bounded by the calendar
    and the fuel list, not by the rows; each batch republishes that small table.
    """
    base = run_dir(spark, "stream_period_counts")
    out = out or f"{base}/counts"
    checkpoint = checkpoint or f"{base}/checkpoint"
    clean = clean_prices(
        survey_stream(spark, data_dir, pattern, files_per_batch), strict=False
    )
    running = clean.groupBy(month_start("data_coleta").alias("month"), "produto").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("valor_venda").alias("__sum")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "month", "produto", "rows", (F.col("__sum") / F.col("rows")).alias("avg_price")
        ).write.mode("overwrite").parquet(out)

    _run(running.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return spark.read.parquet(out)


def ingest_archive_stream(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    pattern: str = "*.zip",
    files_per_batch: int | None = None,
) -> None:
    """Ingest archives as they land in ``landing`` (period read from file names),
    processing what is there and stopping.

    Each micro-batch is parsed once (staged), and the rows of the files that load
    whole go to ``out/rows/batch=<id>``, partitioned by period inside; the per-file
    report goes to ``out/report/batch=<id>``. Both are replaced when a batch is
    replayed, so a restart after a failure neither repeats nor loses rows.
    """
    stream = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", pattern)
    )
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    files = tag_period_from_path(
        stream.load(landing).select(F.col("path").alias("uri"), "content"), "uri"
    ).select("uri", "ano_ref", "semestre_ref", "content")

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        staged = arc.stage_archives(batch)
        files_n, loaded, names = arc.summary(staged)
        arc.file_statuses(staged).select(
            "uri", "ano_ref", "semestre_ref", "loaded", "n_rows", "error"
        ).write.mode("overwrite").parquet(f"{out}/report/batch={batch_id}")
        if loaded:
            rows = arc.stack_records(arc.loaded_records(staged, loaded), names)
            rows.write.mode("overwrite").partitionBy("ano_ref", "semestre_ref").parquet(
                f"{out}/rows/batch={batch_id}"
            )

    _run(files.writeStream.foreachBatch(ingest_batch), checkpoint)


def ingested_rows(spark: SparkSession, out: str) -> DataFrame:
    """Rows written by ``ingest_archive_stream``, columns aligned across batches."""
    return spark.read.option("mergeSchema", "true").parquet(f"{out}/rows")
