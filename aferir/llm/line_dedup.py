"""Removing repeated lines, and lines that nearly repeat an earlier one.

Two lines within ``edits`` edits of each other share one of ``edits + 1`` segments exactly.
Every distinct line is therefore cut into that many segments, which are indexed by line
length, segment number and content. A line then probes the few substrings that can match a
segment of an equally long or slightly shorter line. The pairs found are verified with a
bit-parallel edit distance in which one bit stands for one diagonal of the band.
All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aferir.operators.joins import broadcast_if_small, with_listed_hash
from aferir.session import checkpointed

LETTERS = "eaionrtslhducmpgfbwy"  # counted in each line, three bits each


def segment_bounds(length: Column, number: int, segments: int) -> tuple[Column, Column]:
    """First character (from 0) and size of one segment of a line."""
    first = F.floor(length * number / segments)
    return first, F.floor(length * (number + 1) / segments) - first


def _segment_key(line: Column, length: Column, number: int, first: Column, size: Column) -> Column:
    segment = F.substring(line, (first + 1).cast("int"), size.cast("int"))
    return F.xxhash64(length, F.lit(number), segment)


def index_keys(line: Column, length: Column, edits: int) -> list[Column]:
    """One key for each segment of a line."""
    return [
        _segment_key(line, length, i, *segment_bounds(length, i, edits + 1)) for i in range(edits + 1)
    ]


def probe_keys(line: Column, length: Column, edits: int) -> list[Column]:
    """Keys of the substrings that can equal a segment of a line shorter by up to ``edits``.

    With i segments to the left and the rest to the right, a match needs at most i edits
    before it and at most the rest's number behind it, which bounds how far it is shifted.
    """
    keys = []
    for shorter in range(edits + 1):
        other = length - shorter
        for i in range(edits + 1):
            first, size = segment_bounds(other, i, edits + 1)
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1):
                start = first + shift
                inside = (start >= 0) & (start + size <= length)
                keys.append(F.when(inside, _segment_key(line, other, i, start, size)))
    return keys


def within_edits(left: Column, right: Column, edits: int) -> Column:
    """Whether two strings are at most ``edits`` (up to 15) edits apart.

    The state holds, for each number of errors, one bit per diagonal of the band: the
    prefixes that end there match with so many errors. Each character of ``left`` moves all
    diagonals at once.
    """
    characters = F.struct(F.split(left, "").alias("a"), F.split(right, "").alias("b"))
    # The transform names the split texts, which would be split anew in every step.
    return F.when(F.abs(F.char_length(right) - F.char_length(left)) > edits, False).otherwise(
        F.get(F.transform(F.array(characters), lambda c: _band(c["a"], c["b"], left, right, edits)), F.lit(0))
    )


def _band(a: Column, b: Column, left: Column, right: Column, edits: int) -> Column:
    width = 2 * edits + 1
    full = (1 << width) - 1
    gap = F.char_length(right) - F.char_length(left)

    def moved(state: Column, match: Column) -> Column:
        now = [state["r0"].bitwiseAND(match)]
        for e in range(1, edits + 1):
            below = state[f"r{e - 1}"]  # one error more: replace, drop from left, drop from right
            row = state[f"r{e}"].bitwiseAND(match).bitwiseOR(below).bitwiseOR(F.shiftright(below, 1))
            now.append(row.bitwiseOR(F.shiftleft(now[-1], 1)).bitwiseAND(F.lit(full)))
        return F.struct(*[row.alias(f"r{e}") for e, row in enumerate(now)])

    def step(state: Column, i: Column) -> Column:
        match = F.lit(0)
        for d in range(width):
            other = F.get(b, i + (d - edits)) if d >= edits else F.get(b, F.when(i >= edits - d, i - (edits - d)))
            match = match.bitwiseOR(F.when(F.get(a, i) == other, F.lit(1 << d)).otherwise(0))
        return F.get(F.transform(F.array(match), lambda m: moved(state, m)), F.lit(0))

    start = F.struct(
        *[F.lit(((1 << (e + 1)) - 1) << edits & full).cast("int").alias(f"r{e}") for e in range(edits + 1)]
    )
    length = F.char_length(left)
    steps = F.when(length > 0, F.sequence(F.lit(0), length - 1)).otherwise(F.array().cast("array<int>"))
    end = F.aggregate(steps, start, step, lambda state: state[f"r{edits}"])
    return F.call_function("shiftright", end, F.greatest(gap + edits, F.lit(0))).bitwiseAND(F.lit(1)) == 1


def letter_counts(line: Column) -> Column:
    """Counts of some letters in a line, modulo 8 each, in one number."""
    counts = F.lit(0).cast("long")
    for i, letter in enumerate(LETTERS):
        count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit("")))
        counts = counts.bitwiseOR(F.shiftleft((count % 8).cast("long"), 3 * i))
    return counts


def may_be_near(a: Column, b: Column, edits: int) -> Column:
    """False if the letter counts of two lines rule out so few edits: an edit changes one
    count by one, or two of them."""
    total = F.lit(0)
    for i in range(len(LETTERS)):
        gap = F.abs(F.shiftright(a, 3 * i).bitwiseAND(F.lit(7)) - F.shiftright(b, 3 * i).bitwiseAND(F.lit(7)))
        total = total + F.least(gap, 8 - gap)
    return total <= 2 * edits


def _keyed(lines: DataFrame, keys: Callable[[Column, Column, int], list[Column]], edits: int, *carried: str | Column) -> DataFrame:
    sized = lines.withColumn("length", F.char_length("line"))
    rows = sized.select(*carried, F.explode(F.array(*keys(F.col("line"), F.col("length"), edits))).alias("key"))
    return rows.where("key is not null")


def meeting_keys(line: Column, length: Column, edits: int) -> list[Column]:
    """A few keys of a line, at least one of which it has in common with every line within
    ``edits`` edits.

    Lines of about the same length agree on a size for ``edits + 1`` zones, counted from the
    nearer end of the line. Some zone without an edit has at most as many edits before it as
    zones, and likewise behind it, which bounds how far it is shifted; substrings at half of
    the shifts meet at any of them. Lines next to a change of size have the keys of both.
    """
    step = max(4 * edits, 1)
    own, below = F.floor(length / step), F.floor((length - edits) / step)
    keys = []
    for group, wanted in ((own, F.lit(True)), (below, below != own)):
        zone = F.floor(group * step / (edits + 1))
        for i in range(edits + 1):
            reach = min(i, edits - i)
            first = zone * i if 2 * i <= edits else length - zone * (edits + 1 - i)
            for shift in range(reach + 1):
                segment = F.substring(line, (first + shift + 1).cast("int"), (zone - reach).cast("int"))
                keys.append(F.when(wanted, F.xxhash64(group, F.lit(i), segment)))
    return keys


def lines_sharing_segments(lines: DataFrame, edits: int) -> DataFrame:
    """The distinct lines (columns ``line``, ``id``) that share a segment with another line.

    Only hashes are shuffled to find them, once, and most lines of a corpus end here.
    """
    group = Window.partitionBy("key")
    keyed = _keyed(lines, meeting_keys, edits, "id")
    alike = keyed.select("id", F.min("id").over(group).alias("a"), F.max("id").over(group).alias("b"))
    alike = alike.where("a != b").select("id").distinct()
    return with_listed_hash(lines.select("id", "line"), alike, "id").distinct()


def near_line_pairs(lines: DataFrame, edits: int) -> DataFrame:
    """Candidate pairs ``a``, ``b`` of distinct lines (columns ``line``, ``id``) that share a
    segment; every pair within ``edits`` edits is among them."""
    counted = lines.withColumn("letters", letter_counts(F.col("line")))
    index = _keyed(counted, index_keys, edits, F.col("id").alias("a"), F.col("letters").alias("a_letters"))
    probes = _keyed(counted, probe_keys, edits, F.col("id").alias("b"), F.col("letters").alias("b_letters"))
    near = (F.col("a") != F.col("b")) & may_be_near(F.col("a_letters"), F.col("b_letters"), edits)
    pairs = index.join(probes, "key").where(near)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def drop_repeated_lines(
    docs: DataFrame, edits: int = 2, near_chars: int = 40, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Keep the first occurrence of every line, in order of ``doc_id`` and place.

    A line goes if an earlier line equals it or, for lines of ``near_chars`` characters or
    more, is within ``edits`` edits of it. Lines end at ``\\n``; blank lines stay. Returns
    ``doc_id``, ``text`` (without those lines; a null text stays null), ``n_lines`` and
    ``n_removed`` for every input row, and the columns named in ``keep``. Rows that repeat a
    ``doc_id`` count as one document; rows with a null id are left as they are.
    """
    split = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = split.where(F.trim("line") != "").withColumn("id", F.xxhash64("line"))
    lines = lines.withColumn("check", F.hash("line"))  # equal lines agree in 64 + 32 bits
    same = ["id", "check"]
    seen = checkpointed(lines.select(*same, "doc_id", "place"))
    at = F.struct("doc_id", "place")
    firsts = seen.groupBy(*same).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    long_lines = lines.where(F.char_length("line") >= near_chars)
    alike = checkpointed(lines_sharing_segments(long_lines, edits))
    pairs = checkpointed(near_line_pairs(alike, edits))
    wanted = broadcast_if_small(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    texts = alike.join(wanted, "id", "left_semi").withColumn("check", F.hash("line"))
    texts = checkpointed(texts.join(firsts, same))
    sides = [
        texts.select(F.col("id").alias(n), F.struct("first", "id", "check", "line").alias(f"{n}_line")) for n in "ab"
    ]
    near = (
        pairs.join(sides[0], "a")
        .join(sides[1], "b")
        .where(within_edits(F.col("a_line.line"), F.col("b_line.line"), edits))
        .select(F.greatest("a_line", "b_line").alias("later"))
        .select("later.id", "later.check")
        .distinct()
        .withColumn("near", F.lit(True))
    )
    repeated = firsts.join(near, same, "left").where("near or first != last")
    gone = seen.join(repeated, same).where(F.coalesce("near", F.lit(False)) | (at != F.col("first")))
    # A document's list is no longer than the document.
    gone = gone.groupBy("doc_id").agg(F.collect_set("place").alias("gone"))
    parts = F.split("text", "\n")
    kept = F.filter(parts, lambda _, place: ~F.array_contains("gone", place))
    return docs.select("doc_id", "text", *keep).join(broadcast_if_small(gone), "doc_id", "left").select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size(parts), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
        *keep,
    )
