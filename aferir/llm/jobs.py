"""Jobs that apply the corpus operators to a folder of tables.

Each takes (spark, data_dir) and reads ``documents`` (and ``labels``) from it whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aferir.llm import byte_bpe, line_dedup, near_dedup, packing, quality_classifier, quality_rules, secret_scan
from aferir.llm import sharding, substring_dedup, toxicity
from aferir.llm.labelled import fold, labelled_sample
from aferir.session import read_table

TOXIC_AT = 0.7
GOOD_AT = 0.3


def _leading(df: DataFrame, *names: str) -> DataFrame:
    """The named columns first, the others after them."""
    return df.select(*names, *(name for name in df.columns if name not in names))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    shards = sharding.balanced_shards(read_table(spark, data_dir, "documents"), 8)
    shards = shards.withColumn("law", F.lit("bytes")).withColumn("grown_shard", F.lit(None).cast("int"))
    return _leading(shards, "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled rows outside fold 1 of 3."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    sample, share = labelled_sample(docs, labels.where(fold(3) != 1), "toxic", 3000, 4000)
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(sample, share))
    scored = toxicity.with_decision(scores, TOXIC_AT).withColumn("held_out", F.coalesce(fold(3) == 1, F.lit(False)))
    return _leading(scored, "doc_id", "held_out", "score", "predicted")


def fitted_quality_model(docs: DataFrame, labels: DataFrame) -> quality_classifier.QualityModel:
    """The quality network, trained on labelled rows outside fold 0 of 5."""
    sample, share = labelled_sample(docs, labels.where(fold(5) != 0), "quality", 1500, 16384)
    return quality_classifier.fit_quality(sample, share)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled rows outside fold 0 of 5."""
    docs = read_table(spark, data_dir, "documents")
    scores = quality_classifier.score_quality(docs, fitted_quality_model(docs, read_table(spark, data_dir, "labels")))
    scored = toxicity.with_decision(scores, GOOD_AT).withColumn("held_out", F.coalesce(fold(5) == 0, F.lit(False)))
    return _leading(scored, "doc_id", "held_out", "score", "predicted")


def byte_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level token ids of every document and their decoded bytes, as digests."""
    encoded = byte_bpe.encode_texts(read_table(spark, data_dir, "documents"), offsets=False)
    return byte_bpe.decode_ids(encoded).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces, placed in sequences of at most 4096 tokens."""
    return packing.pack_pieces(packing.token_pieces(read_table(spark, data_dir, "documents")))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule ledger of every document with the verdict of the current policy."""
    ledger = quality_rules.rule_ledger(read_table(spark, data_dir, "documents"))
    judged = ledger.withColumn("base_failed", quality_rules.fails("base")).withColumn("kept", ~quality_rules.fails("v1"))
    measured = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return _leading(judged, "doc_id", *measured, "base_failed", "kept")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat or nearly repeat an earlier one."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))


def documents_without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without long strings known from an earlier one."""
    cut = substring_dedup.remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets: those that stand openly counted per kind and as a
    digest of ``kind:start:end``, and all of them, wrapped ones too, as a list."""
    found = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    openly = F.filter("secrets", lambda s: ~s["wrapped"])

    def counted(kind):
        return F.size(F.filter(openly, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    digest = F.sha2(listed(openly).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *map(counted, secret_scan.KINDS), digest, listed(F.col("secrets")).alias("spans"))
