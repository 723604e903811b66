"""Near-duplicate documents by order-sensitive MinHash.

A text is the sequence of its five-word shingles, repeats told apart by their number. Each
sketch takes the few shingles with the smallest hash values and keeps them in text order, so
two texts share a sketch about as often as they share shingles in the same order. Texts with
a common sketch form a bucket, and all pairs of a bucket are compared. Small buckets are
turned into pairs, larger ones into pairs of blocks that are compared as a whole.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aferir.llm.batches import slices, text_bytes
from aferir.llm.components import connected_components
from aferir.operators.joins import broadcast_if_small
from aferir.session import checkpointed

WORDS = 5
SKETCHES = 16
SAMPLED = 4
SMALL_BUCKET = 8  # texts up to which the pairs of a bucket become rows
BLOCK_BYTES = 8 << 20  # text in one block of a larger bucket, about
_RANDOM = np.random.default_rng(5)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_FACTOR = _RANDOM.integers(1, 2**63, WORDS + SKETCHES + SAMPLED, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32  # ASCII upper case


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def shingles(data: np.ndarray) -> np.ndarray:
    """Hashes of a text's five-word shingles in order. Words are separated by ASCII white
    space and compared without ASCII case; a shorter text is one shingle of all its words."""
    word = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], word, [False])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # A word's hash: the sum of its bytes' numbers, each turned by its place in the word.
    first = np.zeros(len(data), np.int64)
    first[starts] = starts
    place = np.arange(len(data)) - np.maximum.accumulate(first)
    values = _mixed(_BYTE[_FOLD[data]] + place.astype(np.uint64) * _STEP)
    values[~word] = 0
    words = _mixed(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64))
    size = min(WORDS, len(words))
    count = len(words) - size + 1
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total += words[k : k + count] * _FACTOR[k]
    return _mixed(total)


def numbered(values: np.ndarray) -> np.ndarray:
    """Tell repeats apart: the n-th occurrence of a value gets a value of its own."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1])) if len(values) else np.zeros(0, bool)
    if new.all():
        return values
    at = np.arange(len(values))
    nth = np.empty(len(values), np.uint64)
    nth[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return np.where(nth > 0, _mixed(values + nth * _STEP), values)


def sketches(values: np.ndarray) -> np.ndarray:
    """``SKETCHES`` hashes of a text's numbered shingles; each covers the ``SAMPLED`` ones
    with the smallest hash values, in text order."""
    turned = _mixed(values[None, :] * _FACTOR[WORDS : WORDS + SKETCHES, None])
    taken = min(SAMPLED, len(values))
    if taken < len(values):
        chosen = np.sort(np.argpartition(turned, taken - 1, axis=1)[:, :taken], axis=1)
    else:
        chosen = np.broadcast_to(np.arange(taken), (SKETCHES, taken))
    total = np.arange(SKETCHES, dtype=np.uint64)
    for k in range(taken):
        total = _mixed(total + values[chosen[:, k]] * _FACTOR[WORDS + SKETCHES + k])
    return total


def alignment_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shared shingles in order, over all shingles of both; 0 if that is below ``least``.

    The longest common subsequence is found bit-parallel, one bit per shingle of ``b``, in
    the band of diagonals that an alignment of the wanted similarity cannot leave.
    """
    total = len(a) + len(b)
    needed = math.ceil(least * total / (1 + least) - 1e-9)
    if min(len(a), len(b)) < needed:
        return 0.0
    short = min(len(a), len(b))
    differs = np.flatnonzero(a[:short] != b[:short])
    head = int(differs[0]) if len(differs) else short
    a, b = a[head:], b[head:]
    short = min(len(a), len(b))
    differs = np.flatnonzero(a[::-1][:short] != b[::-1][:short])
    tail = int(differs[0]) if len(differs) else short
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    common = head + tail
    if len(a) and len(b):
        reach = total - 2 * needed  # more insertions and deletions than that are too many
        places: dict[int, int] = {}
        for j, value in enumerate(b.tolist()):
            places[value] = places.get(value, 0) | 1 << j
        band, full = (1 << (2 * reach + 1)) - 1, (1 << len(b)) - 1
        row = full
        for i, value in enumerate(a.tolist()):
            match = places.get(value)
            if match:
                match &= band << (i - reach) if i >= reach else band >> (reach - i)
                hit = row & match
                row = ((row + hit) | (row - hit)) & full
        common += len(b) - row.bit_count()
    return common / (total - common) if common >= needed else 0.0


def _sketched(batches):
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for first, last in slices(offsets, 8 << 20):
            rows = []
            for i in range(first, last):
                values = numbered(shingles(data[offsets[i] : offsets[i + 1]]))
                rows.append(sketches(values).astype(np.int64) if len(values) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, last - first),
                    batch.column("digest").slice(first, last - first),
                    pa.array(rows, pa.list_(pa.int64())),
                    pa.array(np.diff(offsets[first : last + 1])),
                ],
                ["doc_id", "digest", "sketches", "size"],
            )


def _compared(least: float):
    def compared(batches):
        for batch in batches:
            mine, my_ends = text_bytes(batch.column("text"))
            theirs, their_ends = text_bytes(batch.column("other_text"))
            last, other, near = None, None, []
            for i, name in enumerate(batch.column("b").to_pylist()):
                if name != last:
                    last, other = name, numbered(shingles(theirs[their_ends[i] : their_ends[i + 1]]))
                values = numbered(shingles(mine[my_ends[i] : my_ends[i + 1]]))
                shared = len(np.intersect1d(values, other, assume_unique=True))
                enough = shared >= least * (len(values) + len(other) - shared) - 1e-9  # in any order
                near.append(enough and alignment_similarity(values, other, least) > 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(near, pa.bool_())], ["a", "b", "near"]
            )

    return compared


def near_in_blocks(
    values: list[np.ndarray], met: list[np.ndarray], blocks: np.ndarray, within: bool, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compare all texts of a block (``within``) or of two blocks with each other, except
    pairs that have a number in ``met`` in common.

    Returns, for each text, the place of one text of its class and the number of its links.
    """
    sizes = np.array([len(v) for v in values])
    ends = np.cumsum(sizes)
    _, codes = np.unique(np.concatenate(values), return_inverse=True)
    met_sizes = np.array([len(m) for m in met])
    met_ends = np.cumsum(met_sizes)
    _, met_codes = np.unique(np.concatenate(met), return_inverse=True)
    met_by = np.repeat(np.arange(len(met)), met_sizes)
    place, known = np.zeros(len(codes) + 1, np.int64), np.zeros(len(met_codes) + 1, bool)
    classes, links = np.arange(len(values)), np.zeros(len(values), np.int64)
    for i, size in enumerate(sizes.tolist()):
        wanted = (sizes >= least * size - 1e-9) & (least * sizes <= size + 1e-9)
        wanted &= blocks == blocks[i] if within else blocks > blocks[i]
        if within:
            wanted[: i + 1] = False
        mine = met_codes[met_ends[i] - met_sizes[i] : met_ends[i]]
        known[mine] = True
        wanted[met_by[known[met_codes]]] = False
        known[mine] = False
        others = np.flatnonzero(wanted)
        if not len(others):
            continue
        mine = codes[ends[i] - size : ends[i]]
        place[mine] = np.arange(1, size + 1)
        at = place[codes[np.repeat(wanted, sizes)]]  # where this text has the others' shingles
        place[mine] = 0
        of = np.repeat(np.arange(len(others)), sizes[others])[at > 0]
        at = at[at > 0]
        shared = np.bincount(of, minlength=len(others))
        near = shared >= least * (size + sizes[others] - shared) - 1e-9  # in any order
        # Shared shingles that have the same order in both texts are the best alignment.
        turned = np.unique(of[1:][(at[1:] < at[:-1]) & (of[1:] == of[:-1])])
        for k in turned[near[turned]].tolist():
            near[k] = alignment_similarity(values[i], values[others[k]], least) > 0
        others = others[near]
        if len(others):
            links[i] += len(others)
            links[others] += 1
            joined = np.unique(np.append(classes[others], classes[i]))
            if len(joined) > 1:
                classes[np.isin(classes, joined)] = joined[0]
    return classes, links


def _blocks_compared(least: float):
    def compared(table: pa.Table) -> pa.Table:
        data, ends = text_bytes(table.column("text"))
        values = [numbered(shingles(data[a:b])) for a, b in zip(ends, ends[1:])]
        met = [np.array(m, np.int64) for m in table.column("met").to_pylist()]
        within = table.column("low")[0] == table.column("high")[0]
        classes, links = near_in_blocks(values, met, table.column("block").to_numpy(), within, least)
        nodes = table.column("node").to_numpy()
        found = links > 0
        return pa.table({"a": nodes[found], "b": nodes[classes[found]], "links": links[found]})

    return compared


def near_duplicate_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest ``doc_id`` of its class)
    and ``links`` (verified links between its text and other texts).

    Input: ``doc_id`` (integer) and ``text``; other columns are ignored. Equal texts are in
    one class. Different texts are linked if they share a sketch and the similarity of their
    shingle sequences is ``least`` or more; classes are the connected components. Null counts
    as empty; texts without words are near equal texts only. Rows with a null id are left out;
    repeated ids give one row.
    """
    known = docs.where("doc_id is not null")
    text = F.coalesce("text", F.lit(""))
    rows = known.select("doc_id", "text", F.md5(text.cast("binary")).alias("digest"))
    sketched = checkpointed(
        rows.mapInArrow(_sketched, "doc_id long, digest string, sketches array<long>, size long")
    )
    # One node per distinct text, named by the first document that has it.
    texts = checkpointed(
        sketched.groupBy("digest").agg(
            F.min("doc_id").alias("node"), F.first("sketches").alias("sketches"), F.first("size").alias("size")
        )
    )
    members = texts.select("node", "size", F.explode("sketches").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).where("n > 1")
    shared = checkpointed(members.drop("size").join(sizes, "bucket"))
    small = shared.where(F.col("n") <= SMALL_BUCKET)
    others = small.select("bucket", F.col("node").alias("b"))
    pairs = small.join(others, "bucket").where("node > b").select(F.col("node").alias("a"), "b").distinct()
    near = _verified(known, checkpointed(pairs), least).where("near").select("a", "b", F.lit(1).cast("long").alias("links"))
    both = near.union(near.select("b", "a", "links"))
    # For each text, a text of its class and the number of links found with it.
    linked = checkpointed(both.union(_large_buckets_compared(known, shared, least)))
    component = connected_components(linked.select("a", "b"))
    classes = sketched.join(texts.select("digest", "node"), "digest").select("doc_id", "node").distinct()
    degree = linked.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    return (
        classes.join(component, "node", "left")
        .join(degree, "node", "left")
        .select(
            "doc_id",
            F.coalesce("component", "node").alias("class_id"),
            F.coalesce("links", F.lit(0)).alias("links"),
        )
    )


def _large_buckets_compared(docs: DataFrame, shared: DataFrame, least: float) -> DataFrame:
    """Compare all pairs of the larger buckets: ``a``, ``b`` (a text of its class), ``links``.

    A bucket is dealt out into blocks, and every two blocks meet in one group. Texts that
    share several buckets are compared in the smallest one only.
    """
    bucket = F.struct("n", "bucket", "bytes")
    every = shared.groupBy("node").agg(F.collect_list(bucket).alias("every"))
    large = every.select("node", "every", F.explode(F.filter("every", lambda x: x["n"] > SMALL_BUCKET)).alias("at"))
    met = F.transform(F.filter("every", lambda x: x < F.col("at")), lambda x: x["bucket"])
    blocks = F.ceil(F.greatest(F.sqrt(F.col("at.n") / 64), F.col("at.bytes") / BLOCK_BYTES))
    placed = large.select("node", "at.bucket", met.alias("met"), blocks.alias("blocks"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = checkpointed(placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    low, high = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    rows = dealt.select("node", "bucket", "met", "block", low, high)
    rows = rows.join(_texts_of(docs, dealt.select("node")).withColumnRenamed("doc_id", "node"), "node")
    return rows.groupBy("bucket", "low", "high").applyInArrow(_blocks_compared(least), "a long, b long, links long")


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents in the only column of ``ids``."""
    texts = docs.select("doc_id", "text").join(broadcast_if_small(ids.toDF("doc_id").distinct()), "doc_id", "left_semi")
    return texts.groupBy("doc_id").agg(F.min("text").alias("text"))


def _verified(docs: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """Fetch both texts of each pair and compare them: ``a``, ``b``, ``near``."""
    texts = _texts_of(docs, pairs.select(F.explode(F.array("a", "b"))))
    theirs = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other_text"))
    # Many pairs may have the same b. The comparisons are dealt out by a, over all tasks.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = pairs.join(theirs, "b").repartition(tasks, "a").join(texts.withColumnRenamed("doc_id", "a"), "a")
    return both.select("a", "b", "text", "other_text").mapInArrow(_compared(least), "a long, b long, near boolean")
