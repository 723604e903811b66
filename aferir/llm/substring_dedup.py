"""Exact removal of long byte strings that repeat across documents.

The corpus is parsed as prefix-free parsing does: a rolling hash over short windows picks
triggers, and the stretch of text governed by one trigger is a phrase, which overlaps the
next one so that every string of ``SPAN`` bytes lies whole in one phrase. Equal strings have
equal triggers, so phrases can be dealt out by trigger and compared there without missing a
match. Repetitive text collapses into a small dictionary of phrases; sorting the dictionary's
suffixes brings equal strings of all documents together, with the first document of each.

Texts are stored once in blocks of a few megabytes. Three passes over the blocks exchange
compact arrays with the dictionary: hashes of triggers and phrases, to learn which recur; the
recurring phrases, with text only where different phrases share a trigger, and then once; and
which strings of those phrases are known from an earlier document. Phrases and the strings of
hot triggers are told apart by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aferir.llm.batches import slices, text_bytes
from aferir.session import run_dir

SPAN = 50
WINDOW = 16
PLACES = SPAN - WINDOW + 1  # windows in a span, and most spans in a phrase
SHIFT = 18  # steps in which a trigger may lie around its anchor
TRIGGER = SPAN + 1 - SHIFT  # bytes in a trigger
BLOCK_BYTES = 2 << 20
DEALT_BYTES = 8 << 20  # text per part of the dictionary
HOT_PHRASES = 10_000  # different phrases of one trigger, beyond which it is hot
_BYTE = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64)
_TURN = np.uint64(0x5851F42D4C957F2D)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 17) - 1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte: the hash of the trigger of the span that starts there, and the hash of the
    32 bytes from there on.

    The window with the least hash anchors a span. The trigger is the anchor with so much text
    around it that it still lies in the span, in one of a few fixed positions.
    """
    size = len(data)
    data = np.concatenate((data, np.zeros(3 * SPAN, np.uint8)))
    trigger, longer = np.empty(size, np.uint64), np.empty(size, np.uint64)
    for first in range(0, size, 1 << 16):
        n = min(1 << 16, size - first)
        part = _BYTE[data[first : first + n + 3 * SPAN]]
        turn, width = _TURN, 1
        while width < WINDOW:
            part = part[:-width] * turn + part[width:]
            turn, width = turn * turn & np.uint64(2**64 - 1), 2 * width
        long = part[:-width] * turn + part[width:]
        longer[first : first + n] = long[:n]
        # The low bits hold the place, so that the first of equal windows is the least.
        part = (_mixed(part) & ~_PLACE) | np.arange(len(part), dtype=np.uint64)
        reach = 1
        while 2 * reach <= PLACES:
            part = np.minimum(part[:-reach], part[reach:])
            reach *= 2
        rest = PLACES - reach
        anchor = (np.minimum(part[:n], part[rest : rest + n]) & _PLACE).astype(np.int64)
        around = (anchor - np.arange(n)) // SHIFT * SHIFT
        begin = anchor - around
        trigger[first : first + n] = long[begin] * _MIX + long[begin + TRIGGER - 2 * WINDOW]
    return trigger, longer


class Parse:
    """The phrases of a block of texts: where each starts, how many spans start in it, its
    trigger and the text it is in."""

    def __init__(self, data: np.ndarray, ends: np.ndarray) -> None:
        old = np.seterr(over="ignore")
        trigger, longer = _hashes(data)
        starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        valid = np.zeros(len(data) + 1, np.int8)  # +1 where spans begin, -1 where they end
        roomy = ends - starts >= SPAN
        np.add.at(valid, starts[roomy], 1)
        np.add.at(valid, ends[roomy] - SPAN + 1, -1)
        valid = np.cumsum(valid[:-1], dtype=np.int8).astype(bool)
        new = valid.copy()
        new[1:] &= trigger[1:] != trigger[:-1]
        new[starts[roomy]] = True
        at = np.flatnonzero(new)
        text = np.searchsorted(ends, at, side="right")
        stop = np.minimum(np.append(at[1:], len(data)), ends[text] - SPAN + 1) if len(at) else at
        pieces = -(-(stop - at) // PLACES)  # periodic text keeps a trigger for long
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        self.start = np.repeat(at, pieces) + nth * PLACES
        self.spans = np.minimum(np.repeat(stop, pieces) - self.start, PLACES)
        self.trigger = _mixed(trigger[self.start])
        self.longer = longer
        self.text = np.repeat(text, pieces)
        # Two spans cover a phrase, and two 32-byte hashes cover a span.
        last = self.start + self.spans - 1
        parts = [longer[self.start], longer[self.start + SPAN - 32], longer[last], longer[last + SPAN - 32]]
        self.phrase = self.spans.astype(np.uint64)
        for part in parts:
            self.phrase = (self.phrase ^ (self.phrase >> np.uint64(31))) * _MIX + part
        np.seterr(**old)

    def entries(self, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct phrases ordered by part: one phrase of each, its part, and the entry that
        each phrase of the block belongs to."""
        _, first, entry = np.unique(self.phrase, return_index=True, return_inverse=True)
        order, part = _dealt(self.trigger[first], parts)
        return first[order], part, _places(order)[entry]

    def questions(self, parts: int, ids: np.ndarray, answers: list | None) -> Questions:
        """What the block asks the dictionary, given what is known of its entries."""
        one, part, entry = self.entries(parts)
        shared, more = _answers(answers, 2 * len(one)).reshape(-1, 2).T
        whole, loose = np.flatnonzero(shared[entry]), np.flatnonzero((more & ~shared)[entry])
        kept = one[shared]
        begin = np.cumsum(self.spans[kept]) - self.spans[kept]
        number = (np.cumsum(shared) - 1)[entry[whole]]
        phrases = np.concatenate((whole, loose))
        at = ranges(self.start[phrases], self.spans[phrases])
        document = np.repeat(ids[self.text[phrases]], self.spans[phrases])
        # Spans of hot triggers are asked for one by one, dealt out by their own hash.
        known = int(self.spans[whole].sum())
        span = _mixed(self.longer[at[known:]] * _MIX + self.longer[at[known:] + SPAN - 32])
        span, first, which = np.unique(span, return_index=True, return_inverse=True)
        order, loose_part = _dealt(span, parts)
        which = len(kept) + _places(order)[which]
        question = np.concatenate((np.repeat(number, self.spans[whole]), which))
        least = np.full(len(kept) + len(span), np.iinfo(np.int64).max)
        np.minimum.at(least, question, document)
        return Questions(
            part=np.concatenate((part[shared], parts + loose_part)),
            start=np.concatenate((self.start[kept], at[known:][first[order]])),
            spans=np.concatenate((self.spans[kept], np.ones(len(span), np.int64))),
            phrase=np.concatenate((self.phrase[kept], span[order])),
            text=np.concatenate((more[shared], np.zeros(len(span), bool))),
            least=least,
            at=at,
            repeats=document > least[question],
            answer=np.concatenate((ranges(begin[number], self.spans[whole]), self.spans[kept].sum() + which - len(kept))),
        )


@dataclass
class Questions:
    """Phrases, ordered by part, of which a block asks who had their spans before; and the spans
    of the block that the answers are for."""

    part: np.ndarray
    start: np.ndarray
    spans: np.ndarray
    phrase: np.ndarray
    text: np.ndarray  # whether this block sends the phrase's text
    least: np.ndarray  # smallest document id with the phrase in this block
    at: np.ndarray  # where each span starts
    repeats: np.ndarray  # whether an earlier document of this block has it
    answer: np.ndarray  # which of the answers is the span's


def _dealt(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the hashes by part, and their parts in that order."""
    part = (hashes % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    return order, part[order]


def _places(order: np.ndarray) -> np.ndarray:
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(len(order))
    return places


def ranges(start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    return np.repeat(start - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _parts(part: np.ndarray):
    """(part, from, to) of each run in a sorted array of parts."""
    edges = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True]))) if len(part) else []
    return [(int(part[a]), int(a), int(b)) for a, b in zip(edges[:-1], edges[1:])]


def _packed(batch: pa.RecordBatch) -> bytes:
    """The columns that only travel along, as an Arrow stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _blocks(batches):
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        ids = batch.column("doc_id").to_numpy()
        for first, last in slices(offsets, BLOCK_BYTES):
            ends = (offsets[first + 1 : last + 1] - offsets[first]).astype(np.int64)
            rest = batch.slice(first, last - first).drop_columns(["doc_id", "text"])
            text = data[offsets[first] : offsets[last]].tobytes()
            row = {
                "block": number,
                "size": len(text),
                "rest": _packed(rest),
                "ids": ids[first:last].astype(np.int64).tobytes(),
                "ends": ends.tobytes(),
                "data": pa.compress(text, "zstd", asbytes=True),
            }
            yield pa.RecordBatch.from_pylist([row])
            number += 1


def _rows(batches):
    """The blocks one at a time: a batch may hold all those of its input split."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _read(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        np.frombuffer(row["ids"], np.int64),
        np.frombuffer(row["ends"], np.int64),
        np.frombuffer(pa.decompress(row["data"], row["size"], "zstd", asbytes=True), np.uint8),
    )


def _answers(found: list | None, size: int) -> np.ndarray:
    """Bits that came back in order of part, as one array."""
    bits = [np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=a["n"]) for a in sorted(found or [], key=lambda a: a["part"])]
    return np.concatenate(bits).astype(bool) if bits else np.zeros(size, bool)


def _send_entries(parts: int):
    def send(batches):
        for row in _rows(batches):
            _, ends, data = _read(row)
            parse = Parse(data, ends)
            one, part, _ = parse.entries(parts)
            _, which = np.unique(parse.trigger, return_inverse=True)
            low, high = np.full(len(which), len(ends)), np.full(len(which), -1)
            np.minimum.at(low, which, parse.text)
            np.maximum.at(high, which, parse.text)
            # 31 bits of the trigger, and whether two texts of this block have it.
            short = (parse.trigger[one] >> np.uint64(32)).astype(np.uint32) & np.uint32(0xFFFFFFFE)
            short |= (low != high)[which[one]].astype(np.uint32)
            phrase = parse.phrase[one]
            rows = [
                {"part": p, "block": row["block"], "trigger": short[a:b].tobytes(), "phrase": phrase[a:b].tobytes()}
                for p, a, b in _parts(part)
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _arrow("trigger", "phrase"))

    return send


def _arrow(*names: str) -> pa.Schema:
    return pa.schema([("part", pa.int64()), ("block", pa.int64())] + [(name, pa.binary()) for name in names])


_ANSWER = "block long, part long, n int, bits binary"
_ANSWER_ARROW = pa.schema([("block", pa.int64()), ("part", pa.int64()), ("n", pa.int32()), ("bits", pa.binary())])


def _answer(table: pa.Table, sizes: list[int], bits: np.ndarray) -> pa.Table:
    rows, at = [], 0
    for block, part, size in zip(table["block"].to_pylist(), table["part"].to_pylist(), sizes):
        rows.append({"block": block, "part": part, "n": size, "bits": np.packbits(bits[at : at + size]).tobytes()})
        at += size
    return pa.Table.from_pylist(rows, _ANSWER_ARROW)


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _recurring(table: pa.Table) -> pa.Table:
    """Two bits for each entry: is its trigger in more than one text, and must this block send
    the phrase's text, because other phrases have the trigger too and no block before it has
    the phrase? The second bit alone marks a hot trigger."""
    short, phrase = _joined(table, "trigger", np.uint32), _joined(table, "phrase", np.uint64)
    sizes = [len(found) // 4 for found in table["trigger"].to_pylist()]
    block = np.repeat(np.arange(len(sizes)), sizes)
    triggers, which = np.unique(short >> np.uint32(1), return_inverse=True)
    low, high = np.full(len(triggers), len(sizes)), np.full(len(triggers), -1)
    np.minimum.at(low, which, block)
    np.maximum.at(high, which, block)
    shared = low != high
    shared[which[(short & np.uint32(1)).astype(bool)]] = True
    _, first = np.unique(phrase, return_index=True)
    phrases = np.bincount(which[first], minlength=len(triggers))
    hot = shared & (phrases > HOT_PHRASES)
    bits = np.zeros((len(short), 2), bool)
    bits[:, 0] = (shared & ~hot)[which]
    bits[first, 1] = (shared & (phrases > 1))[which[first]]
    bits[hot[which], 1] = True
    return _answer(table, [2 * size for size in sizes], bits.ravel())


def _send_phrases(parts: int):
    def send(batches):
        for row in _rows(batches):
            ids, ends, data = _read(row)
            asked = Parse(data, ends).questions(parts, ids, row["recurs"])
            rows = []
            for p, a, b in _parts(asked.part):
                sent = asked.text[a:b]
                text = ranges(asked.start[a:b][sent], asked.spans[a:b][sent] + SPAN - 1)
                rows.append(
                    {
                        "part": p,
                        "block": row["block"],
                        "spans": (2 * asked.spans[a:b] + sent).astype(np.uint8).tobytes(),
                        "least": asked.least[a:b].tobytes(),
                        "phrase": asked.phrase[a:b].tobytes(),
                        "text": data[text].tobytes(),
                    }
                )
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _arrow("spans", "least", "phrase", "text"))

    return send


def _known_earlier(table: pa.Table) -> pa.Table:
    """For each span of each phrase: does a document before the block's first one have it?

    The phrases of all blocks form the dictionary. A phrase that shares its trigger with no
    other is only compared by its hash. The suffixes of the others, cut to a span, are sorted,
    so that equal spans are neighbours.
    """
    many, least = _joined(table, "spans", np.uint8).astype(np.int64), _joined(table, "least", np.int64)
    sent, many = np.flatnonzero(many & 1), many >> 1
    _, one, phrase = np.unique(_joined(table, "phrase", np.uint64), return_index=True, return_inverse=True)
    earliest = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(earliest, phrase, least)
    of_span = np.repeat(earliest, many[one])
    begin = np.cumsum(many[one]) - many[one]
    if len(sent):
        lengths = many[sent] + SPAN - 1
        suffixes = np.lib.stride_tricks.sliding_window_view(_joined(table, "text", np.uint8), SPAN)
        suffixes = suffixes[ranges(np.cumsum(lengths) - lengths, many[sent])].view(f"S{SPAN}").ravel()
        place = ranges(begin[phrase[sent]], many[sent])
        order = np.argsort(suffixes)
        ranked = suffixes[order]
        new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
        smallest = np.minimum.reduceat(of_span[place[order]], np.flatnonzero(new))
        of_span[place[order]] = smallest[np.cumsum(new) - 1]
    sizes = np.add.reduceat(many, np.cumsum([0] + [len(x) for x in table["spans"].to_pylist()])[:-1]).tolist()
    return _answer(table, sizes, of_span[ranges(begin[phrase], many)] < np.repeat(least, many))


def _whole_characters(gone: np.ndarray, ends: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Extend the removed bytes to all bytes of the UTF-8 characters they belong to."""
    begins = (data & 0xC0) != 0x80
    begins[ends[ends < len(data)]] = True
    begins[:1] = True
    first = np.flatnonzero(begins)
    return np.repeat(np.logical_or.reduceat(gone, first), np.diff(np.append(first, len(data)))) if len(first) else gone


def _cut(parts: int, whole_characters: bool):
    def cut(batches):
        for row in _rows(batches):
            ids, ends, data = _read(row)
            asked = Parse(data, ends).questions(parts, ids, row["recurs"])
            known = _answers(row["known"], int(asked.spans.sum()))
            begun = np.zeros(len(data) + SPAN, np.int32)
            begun[asked.at[asked.repeats | known[asked.answer]] + SPAN] = 1
            begun = np.cumsum(begun)
            gone = begun[SPAN:] > begun[:-SPAN]
            if whole_characters:
                gone = _whole_characters(gone, ends, data)
            cut_texts = _without(ids, ends, data, gone)
            rest = pa.ipc.open_stream(row["rest"]).read_next_batch()
            yield pa.RecordBatch.from_arrays(
                [*cut_texts.columns, *rest.columns], [*cut_texts.schema.names, *rest.schema.names]
            )

    return cut


def _without(ids: np.ndarray, ends: np.ndarray, data: np.ndarray, gone: np.ndarray) -> pa.RecordBatch:
    starts = np.concatenate(([0], ends[:-1]))
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    inner = starts[starts < len(data)]
    begins[inner] = gone[inner]
    removed, spans = (np.concatenate(([0], np.cumsum(x))) for x in (gone, begins))
    kept = data[~gone].tobytes()
    at = np.concatenate((starts - removed[starts], [len(kept)])).tolist()
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids),
            pa.array(ends - starts),
            pa.array(removed[ends] - removed[starts]),
            pa.array(spans[ends] - spans[starts]),
            pa.array([kept[a:b] for a, b in zip(at, at[1:])], pa.binary()),
        ],
        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
    )


def _returned(blocks: DataFrame, answers: DataFrame, name: str) -> DataFrame:
    """Give each block its answers, by the same plan at every size."""
    lists = answers.groupBy("block").agg(F.collect_list(F.struct("part", "n", "bits")).alias(name))
    return blocks.join(lists.hint("shuffle_hash"), "block", "left")


def remove_repeated_spans(
    docs: DataFrame, keep: tuple[str, ...] = (), whole_characters: bool = False
) -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a document with a
    smaller ``doc_id``, judged on the texts as given.

    Input: ``doc_id`` (integer) and ``text``. Returns, for every row, the columns named in
    ``keep`` and ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the
    remaining UTF-8 bytes; a cut may fall inside a character, unless ``whole_characters`` lets
    it take the rest of the character too). Null counts as empty; texts under 50 bytes stay
    whole. Rows with a null id stay whole and remove nothing; rows that share an id do not
    remove each other's text.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "repeated_spans")
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text", *keep)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    blocks = stored(rows.mapInArrow(_blocks, "block long, size long, rest binary, ids binary, ends binary, data binary"), "blocks")
    total = blocks.agg(F.sum("size")).first()[0] or 0
    parts = int(total // DEALT_BYTES) + 8
    sent = blocks.mapInArrow(_send_entries(parts), "part long, block long, trigger binary, phrase binary")
    recurring = stored(sent.groupBy("part").applyInArrow(_recurring, _ANSWER), "recurring")
    informed = _returned(blocks, recurring, "recurs")
    phrases = informed.mapInArrow(
        _send_phrases(parts), "part long, block long, spans binary, least binary, phrase binary, text binary"
    )
    known = stored(phrases.groupBy("part").applyInArrow(_known_earlier, _ANSWER), "known")
    schema = T.StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    for name in keep:
        schema = schema.add(docs.schema[name])
    cut = _returned(informed, known, "known").mapInArrow(_cut(parts, whole_characters), schema)
    text, none = F.coalesce("text", F.lit("")).cast("binary"), F.lit(0).cast("long")
    unnamed = docs.where("doc_id is null").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        none.alias("n_removed"),
        none.alias("n_spans"),
        text.alias("kept"),
        *keep,
    )
    return cut.union(unnamed)
