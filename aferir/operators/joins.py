"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aferir.session import checkpointed

# Largest number of rows a side may have to be broadcast by ``broadcast_if_small``.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(side: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast of ``side`` when it has at most ``max_rows`` rows.

    Meant for already-aggregated sides (one row per group, per file, ...). The
    side is checkpointed first, so the count and the join read one stored copy
    rather than computing it twice. Beyond the limit the join stays a shuffle
    join, where adaptive execution splits skewed partitions.
    """
    stored = checkpointed(side)
    if stored.count() <= max_rows:
        return F.broadcast(stored)
    return stored


def with_listed_hash(rows: DataFrame, hashes: DataFrame, name: str, max_rows: int | None = None) -> DataFrame:
    """The rows whose ``name``, a 64-bit hash, is in the table ``hashes`` of distinct ones.

    Up to ``max_rows`` hashes are broadcast. Of more, eight share a broadcast word of 64 bits, in
    which each sets one; rows whose bit is not set are not listed, and only the few others are
    shuffled to be looked up.
    """
    max_rows = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    stored = checkpointed(hashes.select(name))
    count = stored.count()
    if count <= max_rows:
        return rows.join(F.broadcast(stored), name, "left_semi")
    word = F.pmod(name, F.lit(count // 8 + 1)).alias("__word")
    bit = F.shiftrightunsigned(name, 58).cast("int")
    masks = stored.select(word, F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("__bit"))
    masks = broadcast_if_small(masks.groupBy("__word").agg(F.bit_or("__bit").alias("__mask")), max_rows)
    likely = rows.select("*", word).join(masks, "__word").where(F.getbit("__mask", bit) == 1)
    return likely.select(*rows.columns).join(stored, name, "left_semi")
