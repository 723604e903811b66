"""Byte-level BPE: texts to token ids with character offsets, and back to exact bytes."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aferir.llm.batches import slices, text_bytes
from aferir.llm.tokens import SpacedEncoder, once_per_process, tokenizer_path


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary: the
    byte's own Latin-1 character if that is visible, else the next one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


def token_table(definition: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes end to end, and where each token's bytes start (with the end)."""
    of_character = {c: b for b, c in enumerate(byte_characters())}
    vocabulary = json.loads(definition)["model"]["vocab"]
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        if all(c in of_character for c in token):
            tokens[number] = bytes(of_character[c] for c in token)
    starts = np.concatenate(([0], np.cumsum([len(t) for t in tokens])))
    return np.frombuffer(b"".join(tokens), np.uint8), starts


def _character_starts(text: bytes, lengths: np.ndarray) -> np.ndarray:
    """The character in which each token starts; tokens may start inside a character."""
    at = np.cumsum(lengths) - lengths
    leads = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    return (np.cumsum(leads)[at] - 1) if len(at) else at


def encode_texts(docs: DataFrame, vocabulary: str | None = None, offsets: bool = True) -> DataFrame:
    """Encode every text: ``doc_id``, ``ids`` and, if asked for, ``starts`` (the character
    in which each token starts).

    Input: ``doc_id`` and ``text``; other columns are ignored. ``vocabulary`` is the path of
    a byte-level vocabulary for the ``tokenizers`` library (default: byte_bpe_50k.json in
    TOKENIZER_DIR), read here and sent to the executors. Special tokens written in a text
    are ordinary text. Null and empty texts have no ids. Repeated and null ids keep their
    rows.
    """
    path = vocabulary or tokenizer_path("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary file
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encoded(batches):
        encoder = once_per_process(lambda: SpacedEncoder(shared.value, True), path)
        sizes = np.diff(token_table(shared.value)[1]) if offsets else None
        for batch in batches:
            data, ends = text_bytes(batch.column("text"))
            for first, last in slices(ends, 4 << 20):
                raw = [data[ends[i] : ends[i + 1]].tobytes() for i in range(first, last)]
                found = encoder.encode([r.decode() for r in raw])
                ids = _lists([np.frombuffer(f, "<i4") for f in found])
                columns = [batch.column("doc_id").slice(first, last - first), ids]
                if offsets:
                    columns.append(
                        _lists([_character_starts(r, sizes[np.frombuffer(f, "<i4")]) for r, f in zip(raw, found)])
                    )
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "starts"][: len(columns)])

    schema = f"doc_id {kind}, ids array<int>" + (", starts array<int>" if offsets else "")
    return docs.select("doc_id", "text").mapInArrow(encoded, schema)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(r) for r in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows).astype(np.int32)))


def decode_ids(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``bytes`` to rows with ``ids``: the exact bytes that the ids stand for.

    A character may be split over tokens, so the bytes are joined before anything reads them
    as text. Null ids give no bytes. The other columns are kept.
    """
    with open(vocabulary or tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(token_table(file.read()))

    def decoded(batches):
        data, starts = shared.value
        sizes = np.diff(starts)
        for batch in batches:
            column = batch.column("ids")
            out = []
            for i in range(len(column)):
                ids = column[i].values
                ids = ids.to_numpy(zero_copy_only=False) if ids is not None else np.zeros(0, np.int32)
                lengths = sizes[ids]
                skip = np.repeat(starts[ids] - (np.cumsum(lengths) - lengths), lengths)
                out.append(data[skip + np.arange(len(skip))].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [*batch.schema.names, "bytes"])

    schema = encoded.drop("bytes").schema.add("bytes", "binary")
    return encoded.drop("bytes").mapInArrow(decoded, schema)
