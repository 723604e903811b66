"""The trie of shared conversation beginnings, and what sharing them would save.

A node is a distinct sequence of first turns. Most beginnings belong to a single conversation,
so they are screened before anything is grouped: a count-min sketch of all beginnings never
counts too few, so an estimate of one proves that a beginning is not shared. From there on a
conversation is a tail of its own and its nodes are written at once; only beginnings that may
be shared are shuffled and counted exactly.

Sums over a subtree need no walk over the levels. A node belongs to its smallest conversation,
its owner; owning a node means owning all nodes behind it. So each conversation adds to each
of its beginnings what lies between that beginning and the first node that it owns.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aferir.llm.streams import stream_groups
from aferir.session import checkpointed

ROWS = 3  # independent counts of every beginning
MOST_CELLS = 1 << 24  # counters in each row; with more beginnings the estimates get looser
BLOCK = 1 << 16

ROOT = hashlib.md5().digest()
NOTHING = hashlib.sha256().hexdigest()
SHARED, TOP, INSIDE = range(3)  # a node that may be shared, the first of a tail, a further one


def _beginnings(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per conversation and depth, in order: the ``node`` (a digest of all turns so
    far), the bytes of text ``before`` its last turn and ``upto`` its end, and whether the
    conversation ends there (``last``)."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.md5(F.encode(F.concat(F.length(role), F.lit(":"), role, text), "UTF-8")))
    rows = turns.select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    # An id alone is a conversation without turns, or adds nothing to one that has some.
    rows = rows.unionByName(ids.select("conv_id"), allowMissingColumns=True).where("conv_id is not null")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest").drop("turn")

    def chained(_, group):
        depth, node, before, upto = 0, ROOT, 0, 0
        for _, digest, size in group:
            if digest is not None:
                yield depth, node, before, upto, False
                depth, node, before, upto = depth + 1, hashlib.md5(node + digest).digest(), upto, upto + size
        yield depth, node, before, upto, True

    return stream_groups(rows, chained, {"depth": "long", "node": "binary", "before": "long", "upto": "long", "last": "boolean"})


def _cells(nodes: pa.Array, width: int) -> np.ndarray:
    """The counter of each node in each row of the sketch, numbered through all rows."""
    halves = np.frombuffer(b"".join(nodes.to_pylist()), "<u8").reshape(-1, 2)
    row = np.arange(ROWS, dtype=np.uint64)
    return (halves[:, :1] + row * halves[:, 1:]) % np.uint64(width) + row * np.uint64(width)


def beginnings_sketch(beginnings: DataFrame) -> np.ndarray:
    """A count-min sketch of the nodes, with counts above 2 kept as 2.

    Every task fills a sketch of its own; equal blocks of them are added up on the executors.
    What reaches the driver has at most ``ROWS * MOST_CELLS`` bytes.
    """
    width = BLOCK
    while width < min(4 * beginnings.count(), MOST_CELLS):
        width *= 2

    def counted(batches):
        sketch = np.zeros(ROWS * width, np.uint8)
        for batch in batches:
            cells, times = np.unique(_cells(batch.column("node"), width), return_counts=True)
            sketch[cells] = np.minimum(sketch[cells] + times, 2)
        filled = [block for block in range(len(sketch) // BLOCK) if sketch[block * BLOCK : (block + 1) * BLOCK].any()]
        for block in filled:
            counts = sketch[block * BLOCK : (block + 1) * BLOCK].tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([counts])], ["block", "counts"])

    def added(_, group):
        total = np.zeros(BLOCK, np.uint8)
        for _, counts in group:
            total = np.minimum(total + np.frombuffer(counts, np.uint8), 2)
        yield (total.tobytes(),)

    parts = beginnings.select("node").mapInArrow(counted, "block long, counts binary")
    merged = stream_groups(parts.repartition("block").sortWithinPartitions("block"), added, {"counts": "binary"}, 16)
    sketch = np.zeros(ROWS * width, np.uint8)
    for block, counts in merged.toLocalIterator():
        sketch[block * BLOCK : (block + 1) * BLOCK] = np.frombuffer(counts, np.uint8)
    return sketch


def screened(beginnings: DataFrame, sketch: np.ndarray) -> DataFrame:
    """Add ``place``: whether a node may be shared, or is the first or a further one of a tail.

    What follows a beginning that one conversation has alone is its own as well, so a tail
    goes on to the conversation's end. Rows must come in the order of ``_beginnings``.
    """
    shared = beginnings.sparkSession.sparkContext.broadcast(sketch)

    def placed(batches):
        alone = False
        for batch in batches:
            starts = batch.column("depth").to_numpy() == 0
            single = shared.value[_cells(batch.column("node"), len(shared.value) // ROWS)].min(axis=1) < 2
            single[:1] |= alone & ~starts[:1]
            at = np.arange(len(starts))
            tail = np.maximum.accumulate(np.where(single, at, -1)) >= np.maximum.accumulate(np.where(starts, at, 0))
            inside = np.concatenate(([alone], tail[:-1])) & ~starts
            alone = tail[-1] if len(tail) else alone
            place = pa.array(np.where(tail, np.where(inside, INSIDE, TOP), SHARED).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, place], [*batch.schema.names, "place"])

    return beginnings.mapInArrow(placed, beginnings.withColumn("place", F.lit(0)).schema)


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids that end there, ascending and joined by commas. Ids are
    joined in ranges first, so that a node with very many ends is hashed in large pieces."""
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    ranges = ends.groupBy("node", F.shiftright("conv_id", 16).alias("range")).agg(ids.alias("ids"))

    def digested(_, group):
        digest, comma = hashlib.sha256(), b""
        for _, _, ids in group:
            digest.update(comma + ids.encode())
            comma = b","
        yield (digest.hexdigest(),)

    ranges = ranges.repartition("node").sortWithinPartitions("node", "range")
    return stream_groups(ranges, digested, {"ends_sha256": "string"})


def conversation_trie(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per node: ``conv_id`` (its smallest conversation), ``depth``,
    ``parent_conv_id`` (the parent's; null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes in its subtree, itself included), ``saved_tokens`` (UTF-8
    bytes in its subtree that repeat what another conversation holds) and ``ends_sha256``
    (digest of the conversations that end there).

    Input: turns with ``conv_id`` (an integer), ``turn``, ``role`` and ``text``, and the
    ``conv_id`` of conversations that may have no turns; other columns are ignored. Null roles
    and texts count as empty; null turn numbers come first, turns of one number in the order of
    a digest. Rows without an id belong to no conversation and are ignored. Without any
    conversation there is no node.
    """
    beginnings = checkpointed(_beginnings(turns, ids))
    rows = screened(beginnings, beginnings_sketch(beginnings))

    shared = rows.where(F.col("place") == SHARED)
    counts = shared.groupBy("node").agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.count_if("last").alias("ends")
    )
    tops = rows.where(F.col("place") == TOP).withColumns(
        {"owner": F.col("conv_id"), "n_convs": F.lit(1).cast("long"), "ends": F.col("last").cast("long")}
    )
    known = shared.join(counts, "node").unionByName(tops)

    whole = Window.partitionBy("conv_id")
    along = whole.orderBy("depth")
    owned = F.col("owner") == F.col("conv_id")
    # Bytes before the first node that the conversation owns, or all its bytes if it owns none.
    repeated = F.coalesce(F.min(F.when(owned, F.col("before"))).over(whole), F.max("upto").over(whole))
    # A tail ends in a leaf; so does a shared node at which all its conversations end.
    leaf = owned & ((F.col("place") == TOP) | (F.col("last") & (F.col("ends") == F.col("n_convs"))))
    known = known.select(
        "*",
        F.lag("owner").over(along).alias("parent_conv_id"),
        F.coalesce(F.lead("owner").over(along) == F.col("conv_id"), F.lit(False)).alias("child"),
        F.max(leaf.cast("long")).over(whole).alias("leaf"),
        F.greatest(repeated - F.col("before"), F.lit(0)).alias("saved"),
    )
    nodes = known.where(F.col("place") == SHARED).groupBy("node").agg(
        F.min("owner").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.min("parent_conv_id").alias("parent_conv_id"),
        F.min("n_convs").alias("n_convs"),
        F.count_if("child").alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
    )
    nodes = nodes.join(_end_digests(shared.where("last")), "node", "left").na.fill({"ends_sha256": NOTHING}).drop("node")

    def alone(part: DataFrame, parent) -> DataFrame:
        one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
        return part.select(
            "conv_id",
            "depth",
            parent.alias("parent_conv_id"),
            one.alias("n_convs"),
            (~F.col("last")).cast("long").alias("n_children"),
            one.alias("n_leaves"),
            none.alias("saved_tokens"),
            F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NOTHING).alias("ends_sha256"),
        )

    tails = alone(known.where(F.col("place") == TOP), F.col("parent_conv_id"))
    return nodes.unionByName(tails).unionByName(alone(rows.where(F.col("place") == INSIDE), F.col("conv_id")))
