"""Secrets in plain and wrapped form; all of them are made up for the tests."""

import base64
import bz2
import gzip
import json
import lzma
import random
import re
import zlib
from urllib.parse import quote

import pytest

from aferir.llm import jobs, secret_scan

SECRET = "api_key = 'made.up/Value+123'"
FOUND = "api_key = 'made.up/Value+123"


def spans(text: str) -> list[tuple[str, str, bool]]:
    found = secret_scan.scan_text(text)
    return [(secret_scan.KINDS[kind], text[start:end], wrapped) for start, kind, end, wrapped in found]


def encoded(data: bytes) -> str:
    return base64.b64encode(data).decode()


def test_open_secrets_follow_the_written_rules():
    assert spans(f"é {SECRET}.") == [("assign", FOUND, False)]
    assert spans("token=short12 password: 1234567") == []
    # The short value is used up with its match, so what follows it has no key word.
    assert spans("token: secret: abcdefgh12") == []
    assert spans("ſecret=abcdefgh12 SECRET=abcdefgh12") == [("assign", "SECRET=abcdefgh12", False)]
    assert spans("AKIA234567890123 AKIA23456789012") == [("access", "AKIA234567890123", False)]
    assert spans("Token=" + "ab" * 16) == [("assign", "Token=" + "ab" * 16, False), ("hex", "ab" * 16, False)]


WRAPPINGS = {
    "url": lambda s: "".join(f"%{byte:02X}" for byte in s.encode()),
    "partly url": quote,
    "unicode": lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    "characters": lambda s: "".join(f"&#{ord(c)};" for c in s),
    "base64": lambda s: encoded(s.encode()),
    "url-safe base64": lambda s: base64.urlsafe_b64encode(("??>>" + s).encode()).decode(),
    "gzip": lambda s: encoded(gzip.compress(s.encode())),
    "zlib": lambda s: encoded(zlib.compress(s.encode())),
    "bzip2": lambda s: encoded(bz2.compress(s.encode())),
    "xz": lambda s: encoded(lzma.compress(s.encode())),
}


@pytest.mark.parametrize("inner", WRAPPINGS)
@pytest.mark.parametrize("outer", WRAPPINGS)
def test_two_layers_are_unwrapped_and_mapped_back(inner, outer):
    wrapped = WRAPPINGS[outer](WRAPPINGS[inner](SECRET))
    text = f"été {wrapped} end"
    found = [(kind, span) for kind, span, hidden in spans(text) if hidden]
    assert [kind for kind, _ in found].count("assign") >= 1
    assert all(span in wrapped for _, span in found)


def test_a_span_covers_just_the_characters_that_hold_the_secret():
    assert spans("see %61pi_key%3Dabcdefgh12, ok") == [("assign", "%61pi_key%3Dabcdefgh12", True)]
    inside = encoded(b"first " + SECRET.encode() + b" last")
    ((_, span, _),) = spans(f"x {inside}")
    start = inside.index(span)
    assert FOUND.encode() in base64.b64decode(inside[start // 4 * 4 :] + "==")
    assert len(span) <= len(FOUND) * 4 / 3 + 2


def test_windows_of_large_compressed_data_and_damaged_data(monkeypatch):
    monkeypatch.setattr(secret_scan, "WINDOW", 1000)
    monkeypatch.setattr(secret_scan, "OVERLAP", 100)
    for before in range(900, 1010, 7):
        blob = encoded(zlib.compress(b"." * before + SECRET.encode() + b"." * 5000))
        assert [kind for kind, _, _ in spans(blob)] == ["assign"]
    blob = gzip.compress(random.Random(1).randbytes(50) + SECRET.encode() * 9)
    assert spans(encoded(blob[:40])) == []


def test_documents_are_listed_whole(spark, tmp_path):
    texts = [SECRET, None, "", "nothing", SECRET, "é " * 100_000 + SECRET, json.dumps({"password": "long enough"})]
    rows = [(i if i != 3 else None, text, "x") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, secrets string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row["doc_id"]: row for row in jobs.secret_spans(spark, str(tmp_path)).collect()}
    assert found[0]["spans"] == f"assign:0:{len(FOUND)}" and found[0]["n_assign"] == 1
    assert found[5]["spans"] == f"assign:200000:{200000 + len(FOUND)}"
    assert found[1]["spans"] == found[2]["spans"] == found[None]["spans"] == found[6]["spans"] == ""
    assert len(found) == 7 and re.fullmatch("[0-9a-f]{64}", found[1]["base_sha256"])
