"""From raw documents to packed training sequences.

Each stage works on what the one before it kept. ``run`` applies them to the ``documents``
table of a folder and stores every stage's result in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aferir.llm import line_dedup, near_dedup, packing, quality_classifier, substring_dedup
from aferir.llm.jobs import GOOD_AT, fitted_quality_model
from aferir.operators.joins import broadcast_if_small
from aferir.session import read_table, run_dir

CARRIED = ("lang", "source")


def _documents(df: DataFrame) -> DataFrame:
    """The columns of ``documents``, with ``n_chars`` of the text as it is now."""
    return df.select("doc_id", "text", *CARRIED, F.char_length("text").cast("long").alias("n_chars"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fitted_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality_classifier.keep_good(docs, model, GOOD_AT)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that repeat or nearly repeat an earlier line; every document stays."""
    return _documents(line_dedup.drop_repeated_lines(docs, keep=CARRIED))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate class."""
    others = near_dedup.near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id")
    return _documents(docs.join(broadcast_if_small(others), "doc_id", "left_anti"))


def drop_repeated_spans(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long strings known from an earlier document; half characters at a cut go too."""
    cut = substring_dedup.remove_repeated_spans(docs, keep=CARRIED, whole_characters=True)
    return _documents(cut.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and place it in sequences of at most 4096 tokens (``ids``)."""
    return packing.pack_pieces(packing.token_pieces(docs, with_ids=True))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("repeated_spans", drop_repeated_spans),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``<data_dir>/documents.parquet`` and return the packed pieces."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
