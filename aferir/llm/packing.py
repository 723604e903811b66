"""Packing tokenized documents into fixed-length training sequences.

Minimum bin slack: each sequence takes the longest piece left and the combination of other
pieces that fills it best, found by subset sums over the lengths still available. Lengths
are bounded by the sequence length, so the search works on a histogram of lengths, and one
combination is used as often as the counts allow. Spark then hands out the places: the
n-th piece of a length goes where the n-th place for that length is.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aferir.llm.batches import slices, text_bytes
from aferir.llm.tokens import SpacelessEncoder, once_per_process, tokenizer_path
from aferir.session import checkpointed

CELLS = 64  # parts in which the pieces of one length are numbered


def token_pieces(
    docs: DataFrame, capacity: int = 4096, end_id: int = 1, vocabulary: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Tokenize every document, end it with ``end_id`` and cut it into pieces of at most
    ``capacity`` tokens: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and,
    if asked for, ``ids``. Only longer documents are cut.

    Input: ``doc_id`` and ``text``; other columns are ignored. ``vocabulary`` is the path of
    a word-level BPE vocabulary for the ``tokenizers`` library (default: word_bpe_49k.json
    in TOKENIZER_DIR). Null and empty texts give one piece holding ``end_id`` alone.
    """
    path = vocabulary or tokenizer_path("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary file
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        encoder = once_per_process(lambda: SpacelessEncoder(shared.value, False), path)
        for batch in batches:
            data, ends = text_bytes(batch.column("text"))
            for first, last in slices(ends, 256 << 10):  # words that stay in the processor's cache
                texts = [data[ends[i] : ends[i + 1]].tobytes().decode() for i in range(first, last)]
                rows = []
                for row, ids in enumerate(encoder.encode(texts), first):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
                of, piece, start, length, crc, parts = zip(*rows)
                columns = [batch.column("doc_id").take(pa.array(of)), pa.array(piece, pa.int32())]
                columns += [pa.array(v, pa.int64()) for v in (start, length, crc)]
                if with_ids:
                    columns.append(pa.array([np.frombuffer(p, "<i4") for p in parts], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def fullest(available: list[tuple[int, int]], room: int) -> dict[int, int]:
    """The combination of (length, count) items, longest first, that fills ``room`` best.

    Bit n of a whole number says whether some combination has n tokens.
    """
    sums, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length, count in available:
        if length > room or not count:
            continue
        steps.append((length, sums))
        for _ in range(min(count, room // length)):
            more = sums | (sums << length) & mask
            if more == sums:
                break
            sums = more
        if sums >> room:
            break
    at, taken = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> at & 1:
            at -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


def packing_plan(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for pieces, from the number of pieces of each length.

    Each entry (length, first, last, sequence, each, offset) says that the pieces ``first``
    to ``last`` - 1 of that length go to sequences from ``sequence`` on, ``each`` of them
    side by side from ``offset``.
    """
    left = dict(sorted(lengths.items(), reverse=True))
    given = dict.fromkeys(left, 0)
    plan, sequence = [], 0
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        taken = fullest(list(left.items()), capacity - longest)
        left[longest] += 1
        taken[longest] = taken.get(longest, 0) + 1
        times = min(left[length] // each for length, each in taken.items())
        offset = 0
        for length, each in taken.items():
            first = given[length]
            given[length] += each * times
            plan.append((length, first, given[length], sequence, each, offset))
            offset += each * length
            left[length] -= each * times
            if not left[length]:
                del left[length]
        sequence += times
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, using few sequences of at most
    ``capacity`` tokens.

    Pieces need ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); other columns are
    kept, but for earlier ones of the two added names. Repeated rows are packed one by one. An empty input gives an empty result.
    """
    spark = pieces.sparkSession
    pieces = checkpointed(pieces.drop("sequence_id", "offset"))
    cell = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(CELLS))
    cells = pieces.groupBy("length", cell.alias("cell")).agg(F.count("*").alias("n"))
    # At most capacity * CELLS rows, whatever the corpus.
    counts = sorted((r["length"], r["cell"], r["n"]) for r in cells.collect())
    totals: dict[int, int] = {}
    starts = []
    for length, part, n in counts:
        starts.append((length, part, totals.get(length, 0)))
        totals[length] = totals.get(length, 0) + n
    plan = packing_plan(totals, capacity)
    # Names that begin with "_" leave room for the other columns of the pieces.
    before = spark.createDataFrame(starts, "length long, _cell long, _before long")
    places = spark.createDataFrame(
        plan, "length long, _first long, _last long, _sequence long, _each long, _place long"
    )
    inside = Window.partitionBy("length", "_cell").orderBy("doc_id", "piece")
    nth = (
        pieces.withColumn("_cell", cell)
        .withColumn("_nth", F.row_number().over(inside) - 1)
        .join(F.broadcast(before), ["length", "_cell"])
        .withColumn("_nth", F.col("_nth") + F.col("_before"))
    )
    within = F.col("_nth") - F.col("_first")
    return (
        nth.join(F.broadcast(places), "length")
        .where("_nth >= _first and _nth < _last")
        .select(
            *[nth[name] for name in pieces.columns],
            (F.col("_sequence") + F.floor(within / F.col("_each"))).alias("sequence_id"),
            (F.col("_place") + within % F.col("_each") * F.col("length")).alias("offset"),
        )
    )
