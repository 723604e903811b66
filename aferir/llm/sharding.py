"""Even shards of a corpus: minimax contiguous partition of atomic text groups.

Equal texts form one group, which is never split. The groups are put in a fixed order
(very large ones first, then by digest), and the order is cut into contiguous shards:
a binary search finds the smallest capacity that a greedy pass can meet, and the cuts
keep to it while they split what is left as evenly as they can.

Only sums over runs of groups reach the driver. A run is opened, down to single groups,
only where a cut can fall into it, so the driver holds the same few thousand sums for
any corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aferir.session import checkpointed

FIRST_DIGITS = 3  # hex digits of the digest that name a run of groups at first
MORE_DIGITS = 2  # and how many more name the parts of an opened run
LARGE_PART = 16  # a group over 1/16 of an even shard goes to the front of the order
SLOT_CELLS = 1024


class _Runs:
    """Sums over runs of groups in order; opened where a position must be exact."""

    def __init__(self, groups: DataFrame) -> None:
        self.groups = groups
        self.rows = self._sums(groups, 1 + FIRST_DIGITS)
        self._add_up()

    @staticmethod
    def _sums(groups: DataFrame, digits: int) -> list[tuple[str, int, int]]:
        run = F.substring("place", 1, digits).alias("run")
        found = groups.groupBy(run).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        return [(r["run"], r["size"], r["n"]) for r in found.collect()]

    def _add_up(self) -> None:
        self.rows.sort()
        self.ends = np.cumsum([0] + [size for _, size, _ in self.rows]).tolist()
        self.total = self.ends[-1]
        self.edges = np.array(self.ends)
        self.wanted: set[int] = set()

    def cut(self, at: int, up: bool = False) -> int:
        """The last group boundary up to ``at`` (``up``: the first one from there on)."""
        at = min(max(at, 0), self.total)
        run = int(np.searchsorted(self.edges, at, side="right")) - 1
        if self.ends[run] == at:
            return at
        if self.rows[run][2] > 1:
            self.wanted.add(run)
        return self.ends[run + up]

    def open(self) -> None:
        """Replace the runs in which an exact boundary was wanted by their parts."""
        by_digits: dict[int, list[str]] = {}
        for run in self.wanted:
            by_digits.setdefault(len(self.rows[run][0]), []).append(self.rows[run][0])
        self.rows = [row for i, row in enumerate(self.rows) if i not in self.wanted]
        for digits, runs in by_digits.items():
            inside = self.groups.where(F.substring("place", 1, digits).isin(runs))
            self.rows += self._sums(inside, digits + MORE_DIGITS)
        self._add_up()


def _smallest_capacity(runs: _Runs, shards: int, largest: int) -> int:
    low, high = max(largest, -(-runs.total // shards)), runs.total
    high = min(high, low + largest)  # greedy shards waste less than one group each
    while low < high:
        middle, at = (low + high) // 2, 0
        for _ in range(shards):
            at = runs.cut(at + middle)
        low, high = (low, middle) if at >= runs.total else (middle + 1, high)
    return low


def _cuts(runs: _Runs, shards: int, capacity: int) -> list[int]:
    """Shard ends that keep to ``capacity`` and stay close to an even split."""
    least = [runs.total]
    for _ in range(shards - 1):
        least.append(runs.cut(least[-1] - capacity, up=True))
    cuts, at = [], 0
    for left, lowest in zip(range(shards, 1, -1), least[:0:-1]):
        even = at + (runs.total - at) // left
        below, above = runs.cut(even), runs.cut(even, up=True)
        nearest = above if below <= at or above - even < even - below else below
        at = max(lowest, min(nearest, runs.cut(at + capacity)))
        cuts.append(at)
    return cuts


def balanced_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Assign every document to one of ``shards`` shards of nearly equal size.

    Input: ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard``
    and ``slot`` (place in the shard, gapless from 0). A null text counts as an empty one.
    Equal texts share a shard, so a shard is larger than the others only where one text's
    copies alone outweigh an even share. Repeated or null ids get rows of their own. An
    empty input gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = checkpointed(
        docs.select(
            "doc_id",
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.md5(text.cast("binary")).alias("digest"),
        )
    )
    sizes = keyed.groupBy("digest").agg(F.sum("size").alias("size"))
    total, largest = sizes.agg(F.sum("size"), F.max("size")).first()
    if total is None:
        total = largest = 0
    # At most shards * LARGE_PART groups can be this large.
    large = [r["digest"] for r in sizes.where(F.col("size") * (shards * LARGE_PART) > total).collect()]
    place = F.concat(F.when(F.col("digest").isin(large), "0").otherwise("1"), "digest")
    runs = _Runs(checkpointed(sizes.select(place.alias("place"), "size")))
    while True:
        capacity = _smallest_capacity(runs, shards, largest)
        cuts = _cuts(runs, shards, capacity)
        if not runs.wanted:
            break
        runs.open()
    shard = F.lit(0)
    for cut in cuts:
        if cut < runs.total:  # the first group from the cut on belongs to the next shard
            shard = shard + (place >= F.lit(runs.rows[runs.ends.index(cut)][0])).cast("int")
        # A cut at the end leaves the later shards empty.
    return _with_slots(keyed.withColumn("shard", shard)).select("doc_id", "size", "text_crc32", "shard", "slot")


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard: cells of rows are counted, then numbered inside."""
    rows = rows.withColumn("cell", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOT_CELLS)))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "cell")
        .agg(F.count("*").alias("n"))
        .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    inside = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32")
    numbered = rows.withColumn("nth", F.row_number().over(inside) - 1)
    # One row per shard and cell: bounded by their numbers.
    return numbered.join(F.broadcast(starts), ["shard", "cell"]).withColumn("slot", F.col("start") + F.col("nth"))
