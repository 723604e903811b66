"""Executor-side readers for published survey archives.

These generators run inside ``mapInArrow`` tasks. The module imports nothing
from the rest of the package and is pickled by value, so executors need only
the standard library and pyarrow, not an installed copy of this package.
"""

from __future__ import annotations

import csv
import io
import shutil
import sys
import tempfile
import urllib.request
import zipfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text that a CSV reader treats as a missing value (the pandas default set).
CSV_NULL_TOKENS = frozenset(
    (
        "",
        "NA",
        "N/A",
        "n/a",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "<NA>",
        "NULL",
        "null",
        "None",
        "NaN",
        "nan",
        "-NaN",
        "-nan",
        "1.#IND",
        "-1.#IND",
        "1.#QNAN",
        "-1.#QNAN",
    )
)

BATCH_ROWS = 8192
SPOOL_BYTES = 64 << 20

TEXT_SCHEMA = pa.schema(
    [
        ("uri", pa.string()),
        ("members", pa.int32()),
        ("status", pa.string()),
        ("text", pa.string()),
    ]
)

STAGED_SCHEMA = pa.schema(
    [
        ("uri", pa.string()),
        ("ano_ref", pa.int32()),
        ("semestre_ref", pa.int32()),
        ("kind", pa.string()),
        ("row_number", pa.int64()),
        ("fields", pa.map_(pa.string(), pa.string())),
        ("members", pa.int32()),
        ("status", pa.string()),
        ("header", pa.list_(pa.string())),
        ("loaded", pa.bool_()),
        ("n_rows", pa.int64()),
        ("error", pa.string()),
    ]
)

FETCH_SCHEMA = pa.schema(
    [
        ("uri", pa.string()),
        ("ano_ref", pa.int32()),
        ("semestre_ref", pa.int32()),
        ("content", pa.binary()),
        ("error", pa.string()),
    ]
)


def open_member(file):
    """Classify an archive, an open file or None: (members, status, zip file, member name).

    status is the first that applies of 'missing', 'not_zip', 'member_count',
    else None (the single member still has to decode as UTF-8).
    """
    if file is None:
        return None, "missing", None, None
    try:
        zf = zipfile.ZipFile(file)
        names = [i.filename for i in zf.infolist()]
    except Exception:  # whatever is wrong with a file, it is reported and the rest loads
        return None, "not_zip", None, None
    if len(names) != 1:
        return len(names), "member_count", None, None
    return 1, None, zf, names[0]


def _file(content):
    return None if content is None else io.BytesIO(content)


def archive_texts(batches):
    """(uri, content) -> (uri, members, status, text): the single CSV member decoded
    as UTF-8 with one leading byte-order mark removed, or why it cannot be read."""
    for batch in batches:
        uris = batch.column("uri").to_pylist()
        contents = batch.column("content").to_pylist()
        out = {"uri": [], "members": [], "status": [], "text": []}
        for uri, content in zip(uris, contents):
            members, status, zf, name = open_member(_file(content))
            text = None
            if status is None:
                try:
                    text = zf.read(name).decode("utf-8")
                    if text.startswith("\ufeff"):
                        text = text[1:]
                    status = "ok"
                except UnicodeDecodeError:
                    status = "bad_encoding"
                except Exception:  # corrupt, encrypted or cut short
                    status = "not_zip"
            out["uri"].append(uri)
            out["members"].append(members)
            out["status"].append(status)
            out["text"].append(text)
        yield pa.RecordBatch.from_pydict(out, schema=TEXT_SCHEMA)


NULL_VALUES = pa.array(sorted(CSV_NULL_TOKENS), pa.string())


def _record_batch(uri, year, half, header, first_row, flat, n):
    """Staged 'record' rows for ``n`` records of one file whose fields, padded to
    the header's width, are concatenated in ``flat``. Null tokens become nulls in
    one Arrow kernel call rather than per field in Python."""
    width = len(header)
    items = pa.array(flat, pa.string())
    items = pc.if_else(pc.is_in(items, value_set=NULL_VALUES), pa.scalar(None, pa.string()), items)
    keys = pa.array(header, pa.string()).take(np.tile(np.arange(width, dtype=np.int32), n))
    fields = pa.MapArray.from_arrays(
        pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32)), keys, items
    )
    return pa.RecordBatch.from_arrays(
        [
            pa.repeat(pa.scalar(uri, pa.string()), n),
            pa.repeat(pa.scalar(year, pa.int32()), n),
            pa.repeat(pa.scalar(half, pa.int32()), n),
            pa.repeat(pa.scalar("record", pa.string()), n),
            pa.array(np.arange(first_row, first_row + n, dtype=np.int64)),
            fields,
            pa.nulls(n, pa.int32()),
            pa.nulls(n, pa.string()),
            pa.nulls(n, pa.list_(pa.string())),
            pa.nulls(n, pa.bool_()),
            pa.nulls(n, pa.int64()),
            pa.nulls(n, pa.string()),
        ],
        schema=STAGED_SCHEMA,
    )


def _file_batch(uri, year, half, members, status, header, loaded, n_rows, error):
    """The one staged 'file' row of an archive."""
    return pa.RecordBatch.from_pylist(
        [
            {
                "uri": uri, "ano_ref": year, "semestre_ref": half, "kind": "file",
                "row_number": None, "fields": None, "members": members, "status": status,
                "header": header, "loaded": loaded, "n_rows": n_rows, "error": error,
            }
        ],
        schema=STAGED_SCHEMA,
    )


#: Stand in for characters that the CSV reader would act on. Both are non-characters,
#: which text interchange does not use.
LONE_CR = "\ufdd0"
END = "\ufdd1"


def _records(zf, name):
    """Records of the member as lists of fields: ';'-separated, double quotes with
    doubled-quote escapes, quoted fields may hold ';' and line breaks. Only LF and CRLF
    end a record. A file that ends inside a quoted field is an error."""
    text = io.TextIOWrapper(zf.open(name), encoding="utf-8-sig", errors="strict", newline="\n")

    def lines():
        for line in text:
            body = line.removesuffix("\n").removesuffix("\r") if line.endswith("\n") else line
            yield body.replace("\r", LONE_CR) + line[len(body) :] if "\r" in body else line
        yield END  # lands in the last field if its quotes are still open

    for record in csv.reader(lines(), delimiter=";", quotechar='"', doublequote=True, strict=False):
        if record and record[-1].endswith(END):
            if record == [END]:
                return
            raise csv.Error("the file ends inside a quoted field")
        yield [field.replace(LONE_CR, "\r") if LONE_CR in field else field for field in record]


def _staged(uri, year, half, file):
    """Staged records of one archive, then its 'file' row (see ``stage_archives``)."""
    members, status, zf, name = open_member(file)
    header, n, error = None, 0, None
    if status is None:
        flat, pending, first = [], 0, 1
        try:
            reader = _records(zf, name)
            first_record = next(reader, None)
            header = [] if first_record is None else list(first_record)
            status = "ok"
            width = len(header)
            pad = [None] * width
            for record in reader:
                size = len(record)
                if not size or error:  # a bad file is still read to its end: it may not be UTF-8
                    continue
                if size > width:
                    error = f"record {n + 1} has {size} fields, header has {width}"
                    continue
                n += 1
                flat.extend(record)
                if size < width:
                    flat.extend(pad[size:])
                pending += 1
                if pending == BATCH_ROWS:
                    yield _record_batch(uri, year, half, header, first, flat, pending)
                    flat, first, pending = [], n + 1, 0
        except UnicodeDecodeError as err:
            status, header, error = "bad_encoding", None, f"not UTF-8: {err.reason}"
        except csv.Error as err:
            error = f"CSV error after record {n}: {err}"
        except Exception as err:  # corrupt, encrypted or cut short
            status, header, error = "not_zip", None, f"unreadable archive: {err}"
        if pending and status == "ok" and error is None:
            yield _record_batch(uri, year, half, header, first, flat, pending)
    if error is None and status != "ok":
        error = {
            "missing": "no content",
            "not_zip": "not a ZIP archive",
            "member_count": f"ZIP holds {members} files, expected 1",
        }[status]
    loaded = status == "ok" and error is None
    yield _file_batch(
        uri, year, half, members, status, header, loaded, n if loaded else None, error
    )


def stage_archives(batches):
    """(uri, ano_ref, semestre_ref, content) -> staged records and file statuses.

    Each data record becomes a 'record' row (1-based ``row_number`` in file
    order, ``fields`` mapping header names to values, null tokens as null,
    short records padded with nulls). Each file ends with one 'file' row:
    member count, archive ``status``, ``header``, whether the file ``loaded``,
    its record count and the error. A record longer than the header, or a
    byte that is not UTF-8, fails the whole file; records already staged for
    it are discarded downstream by keeping only files that loaded. Records are
    emitted in batches of at most ``BATCH_ROWS``, so memory stays bounded
    whatever the file's size.
    """
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        for uri, year, half, content in zip(*(column.to_pylist() for column in batch.columns)):
            yield from _staged(uri, year, half, _file(content))


def open_uri(uri, timeout=60.0):
    """The content behind an address, of any scheme urllib opens (https, http, file)."""
    return urllib.request.urlopen(uri, timeout=timeout)


def stage_addresses(open_address=open_uri):
    """(uri, ano_ref, semestre_ref) -> the same as ``stage_archives``, fetching each file in
    the task that parses it.

    A download is held in memory up to ``SPOOL_BYTES`` and beyond that in a nameless file of
    the task, so its size is not bounded by a table cell or by memory. An address that cannot
    be read, or is empty, fails like any other bad file.
    """

    def staged(batches):
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for uri, year, half in zip(*(column.to_pylist() for column in batch.columns)):
                with tempfile.SpooledTemporaryFile(max_size=SPOOL_BYTES) as file:
                    try:
                        with open_address(uri) as response:
                            shutil.copyfileobj(response, file)
                    except Exception as err:  # any failure is reported per file
                        error = f"{type(err).__name__}: {err}"
                        yield _file_batch(uri, year, half, None, "missing", None, False, None, error)
                        continue
                    empty = not file.tell()
                    file.seek(0)
                    yield from _staged(uri, year, half, None if empty else file)

    return staged


def fetch_uris(batches, timeout=60.0):
    """(uri, ano_ref, semestre_ref) -> the same plus the downloaded ``content`` or
    the ``error``. Any scheme urllib opens works (https, http, file)."""
    for batch in batches:
        out = {"uri": [], "ano_ref": [], "semestre_ref": [], "content": [], "error": []}
        for uri, year, half in zip(
            batch.column("uri").to_pylist(),
            batch.column("ano_ref").to_pylist(),
            batch.column("semestre_ref").to_pylist(),
        ):
            content, error = None, None
            try:
                with open_uri(uri, timeout) as resp:
                    content = resp.read()
            except Exception as err:  # any failure is reported per file
                error = f"{type(err).__name__}: {err}"
            out["uri"].append(uri)
            out["ano_ref"].append(year)
            out["semestre_ref"].append(half)
            out["content"].append(content)
            out["error"].append(error)
        yield pa.RecordBatch.from_pydict(out, schema=FETCH_SCHEMA)
