"""Heuristic quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit
per failed rule, so a policy (a set of rules) or an ablation is a bitwise operation on the
ledger and never reads the texts again.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aferir.llm.batches import slices, text_bytes

SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper"]

#: One bit each, in this order; a bit keeps its meaning for good, new rules are appended.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 and 10 * n_dup_lines > 5 * n_lines",
    "one_letter_words": "word_chars < 2 * n_words",
    "mostly_upper_case": "2 * n_upper > word_chars",
}
BASE = ("few_words", "repeated_windows")
#: Versions of the policy: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE,
    "v1": (*BASE, "many_symbols", "repeated_lines", "one_letter_words", "mostly_upper_case"),
}


def _repeated_words(words: list[bytes]) -> int:
    """Words covered by a three-word window that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def measure(text: bytes) -> tuple[int, ...]:
    """The measurements of one UTF-8 text, in the order of ``MEASURES``.

    Words are separated by ASCII white space, which is also what ``bytes.split`` uses.
    """
    words = text.split()
    joined = b"".join(words)
    chars = len(joined) if joined.isascii() else len(joined.decode("utf-8", "replace"))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        chars,
        len(joined) - len(joined.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(lines),
        len(joined) - len(joined.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
    )


def _measured(batches):
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for first, last in slices(offsets, 16 << 20):
            found = [measure(data[offsets[i] : offsets[i + 1]].tobytes()) for i in range(first, last)]
            columns = [batch.column("doc_id").slice(first, last - first)]
            columns += [pa.array(values, pa.int64()) for values in zip(*found)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *MEASURES])


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the measurements and ``failed`` (rule bits).

    Input: ``doc_id`` and ``text``; other columns are ignored. A null or empty text has no
    words and fails ``few_words`` only. Repeated and null ids keep their rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(
        _measured, f"doc_id {kind}, " + ", ".join(f"{name} long" for name in MEASURES)
    )
    failed = F.lit(0).cast("long")
    for bit, rule in enumerate(RULES.values()):
        failed = failed + F.when(F.expr(rule), F.lit(1 << bit).cast("long")).otherwise(0)
    return rows.withColumn("failed", failed)


def rule_bits(rules: tuple[str, ...]) -> int:
    """The bit mask of a set of rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def fails(policy: str) -> Column:
    """Whether a ledger row fails a rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(rule_bits(POLICIES[policy]))) != 0


def policy_ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects
    (which the policy would keep without the rule)."""
    bits = rule_bits(POLICIES[policy])
    counts = ledger.agg(
        *[
            F.count_if(F.col("failed").bitwiseAND(F.lit(rule_bits((rule,)))) != 0).alias(f"{rule}_failed")
            for rule in POLICIES[policy]
        ],
        *[
            F.count_if(F.col("failed").bitwiseAND(F.lit(bits)) == rule_bits((rule,))).alias(f"{rule}_only")
            for rule in POLICIES[policy]
        ],
    )
    rows = [F.struct(F.lit(r).alias("rule"), F.col(f"{r}_failed").alias("failed"), F.col(f"{r}_only").alias("failed_alone")) for r in POLICIES[policy]]
    return counts.select(F.inline(F.array(*rows)))
