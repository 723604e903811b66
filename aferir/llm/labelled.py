"""Bounded samples of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(modulus: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_bytes: int
) -> tuple[list[tuple[str, int]], float]:
    """Up to ``per_class`` whole texts of each class, and the share of class 1.

    ``labels`` holds ``doc_id`` and ``label`` (0 or 1) for the rows that may be learnt
    from. Texts longer than ``max_bytes`` are not sampled, so the sample is at most
    ``2 * per_class * max_bytes`` bytes for any corpus. The choice follows a hash of the
    id, so it is the same in every run.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    size = F.octet_length("text")
    order = F.xxhash64("doc_id")
    texts = docs.select("doc_id", "text").where(size.between(1, max_bytes))
    share = known.agg(F.avg("label")).first()[0]
    sample = []
    for value in (0, 1):
        # Twice as many ids as texts, as some texts are too long.
        ids = known.where(F.col("label") == value).orderBy(order, "doc_id").limit(2 * per_class)
        found = texts.join(F.broadcast(ids), "doc_id").orderBy(order, "doc_id").limit(per_class)
        sample += [(r["text"], value) for r in found.select("text").collect()]
    return sample, 0.5 if share is None else float(share)
