"""Secrets in texts, also where they are wrapped in URL escapes, Unicode escapes, base64 or
compressed data.

A worklist holds the layers of a text. Each layer is searched, then unwrapped by one step,
and what comes out is a new layer, until nothing new appears. A layer knows which part of
the layer above it came from, so every finding is a span of the original text.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import io
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds of secrets, in the order in which equal starts are listed. An ``assign`` match needs
#: a value of at least 8 characters.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(?ia:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

ESCAPE = re.compile(
    r"%[0-7][0-9A-Fa-f]|(?:%[89A-Fa-f][0-9A-Fa-f])+"
    r"|\\u[0-9A-Fa-f]{4}|\\u\{[0-9A-Fa-f]{1,6}\}|\\x[0-9A-Fa-f]{2}|&#[0-9]{1,7};|&#x[0-9A-Fa-f]{1,6};"
)
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+")
READABLE = re.compile(rb"[\t-\r\x20-\x7e\x80-\xff]+")

# Decompressed data is read in windows of this size, each beginning with the end of the one
# before, so that a small blob cannot fill the memory.
WINDOW = 16 << 20
OVERLAP = 1 << 16


def find_secrets(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind number, end) of the secrets that stand openly in a text."""
    for match in ASSIGN.finditer(text):
        if match.end(2) - match.start(2) >= 8:
            yield match.start(), 0, match.end()
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        for match in pattern.finditer(text):
            yield match.start(), kind, match.end()


class Layer:
    """A text and where it came from: the layer above it and the part it replaces."""

    def __init__(self, text: str, above: Layer | None = None):
        self.text, self.above = text, above

    def part_above(self, start: int, end: int) -> tuple[int, int]:
        raise NotImplementedError

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The span of the original text that a span of this layer stands for."""
        layer = self
        while layer.above is not None:
            start, end = layer.part_above(start, end)
            layer = layer.above
        return start, end


class Unescaped(Layer):
    """A whole layer with its URL and Unicode escapes replaced by their characters."""

    def __init__(self, above: Layer):
        self.at, self.spans = [], []  # where each replacement starts and ends, here and above
        parts, end, length = [], 0, 0
        for match in ESCAPE.finditer(above.text):
            character = _unescape(match.group())
            parts += [above.text[end : match.start()], character]
            length += match.start() - end
            self.at.append(length)
            length += len(character)
            self.spans.append((length, match.start(), match.end()))
            end = match.end()
        super().__init__("".join(parts) + above.text[end:], above)

    def _character_above(self, at: int) -> tuple[int, int]:
        nearest = bisect_right(self.at, at) - 1
        if nearest < 0:
            return at, at + 1
        here, start, end = self.spans[nearest]
        return (start, end) if at < here else (end + at - here, end + at - here + 1)

    def part_above(self, start: int, end: int) -> tuple[int, int]:
        return self._character_above(start)[0], self._character_above(end - 1)[1]


class Decoded(Layer):
    """The text behind a base64 run; three of its bytes stand for four characters. What was
    compressed stands for the whole run."""

    def __init__(self, text: str, above: Layer, run: tuple[int, int], compressed: bool):
        super().__init__(text, above)
        self.run, self.whole = run, compressed

    def part_above(self, start: int, end: int) -> tuple[int, int]:
        if self.whole:
            return self.run
        first = len(self.text[:start].encode())
        last = first + len(self.text[start:end].encode())
        return self.run[0] + first * 4 // 3, self.run[0] - (-last * 4 // 3)


def _unescape(escape: str) -> str:
    if escape[0] == "%":
        return bytes.fromhex(escape.replace("%", "")).decode("utf-8", "replace")
    digits = escape.strip("\\ux{}&#;")
    number = int(digits, 10 if escape[0] == "&" and escape[2] != "x" else 16)
    return chr(number) if number < 0xD800 or 0xDFFF < number < 0x110000 else "�"


def _decompressed(data: bytes) -> Iterator[bytes]:
    """The content of gzip, zlib, bzip2 or xz data, as far as it is intact."""
    try:
        if data.startswith((b"BZh", b"\xfd7zXZ")):
            file = (bz2 if data[:1] == b"B" else lzma).open(io.BytesIO(data))
            yield from iter(lambda: file.read(WINDOW), b"")
        else:
            inflater = zlib.decompressobj(zlib.MAX_WBITS | 32)
            while piece := inflater.decompress(data, WINDOW):
                yield piece
                data = inflater.unconsumed_tail
    except (OSError, EOFError, zlib.error, lzma.LZMAError):
        return


def _behind_base64(layer: Layer) -> Iterator[Layer]:
    for match in BASE64.finditer(layer.text):
        run = match.group()
        if len(run) % 4 == 1:
            continue
        try:
            data = base64.b64decode(run + "=" * (-len(run) % 4), b"-_" if "-" in run or "_" in run else None)
        except binascii.Error:
            continue
        if data.startswith((b"\x1f\x8b", b"x\x01", b"x\x5e", b"x\x9c", b"x\xda", b"BZh", b"\xfd7zXZ")):
            end = ""
            for piece in _decompressed(data):
                text = end + piece.decode("utf-8", "replace")
                yield Decoded(text, layer, match.span(), True)
                end = text[-OVERLAP:]
        if READABLE.fullmatch(data):
            try:
                yield Decoded(data.decode(), layer, match.span(), False)
            except UnicodeDecodeError:
                continue


def unwrap(layer: Layer) -> Iterator[Layer]:
    """The layers directly below a layer."""
    if any(mark in layer.text for mark in ("%", "\\", "&#")) and ESCAPE.search(layer.text):
        yield Unescaped(layer)
    yield from _behind_base64(layer)


def scan_text(text: str) -> list[tuple[int, int, int, bool]]:
    """(start, kind number, end, wrapped) of all secrets of a text, in this order.

    ``wrapped`` marks those that only unwrapping has shown. A layer that was already searched
    for the same part of the text is not searched again, which also ends cycles.
    """
    open_spans = set(find_secrets(text))
    wrapped, seen = set(), set()
    work = [unwrap(Layer(text))]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        key = (*layer.origin(0, max(len(layer.text), 1)), hash(layer.text))
        if key in seen:
            continue
        seen.add(key)
        for start, kind, end in find_secrets(layer.text):
            first, last = layer.origin(start, end)
            wrapped.add((first, kind, last))
        work.append(unwrap(layer))
    return sorted([(*span, False) for span in open_spans] + [(*span, True) for span in wrapped - open_spans])


def _scanned(batches):
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("wrapped", pa.bool_())])
    for batch in batches:
        found = []
        for text in batch.column("text"):
            rows = scan_text(text.as_py() or "")
            found.append([(KINDS[number], start, end, wrapped) for start, number, end, wrapped in rows])
        rows = [[dict(zip(("kind", "start", "end", "wrapped"), f)) for f in row] for row in found]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(kind))], ["doc_id", "secrets"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every text: ``doc_id`` and ``secrets``, an array of ``kind``, ``start``,
    ``end`` (characters, end exclusive) and ``wrapped``, ordered by start and kind.

    Input: ``doc_id`` and ``text``; other columns are ignored. Null and empty texts hold no
    secrets. Repeated and null ids keep their rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scanned, f"doc_id {kind}, secrets array<struct<kind: string, start: long, end: long, wrapped: boolean>>"
    )
