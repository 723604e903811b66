"""Repair of the turn structure of conversations, with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of user and assistant
turns, without blank, repeated or broken-off turns. The edits are found by iterative-deepening
A*: a depth-first search in the order of the edits' initials, under a cost bound that grows
only as far as it must. The first path within the bound is then the cheapest one and, among
equally cheap ones, the first in ASCII order.

The search needs one character of each turn, so the first shuffle carries no texts. The second
one brings each conversation's edits to its texts, which then stream past in order: no
conversation is held in memory, however long.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aferir.llm.streams import stream_groups

SPACES = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3  # costs of the edits
BROKEN_OFF = 3  # added for a turn that stays although its text breaks off

#: States of a repaired conversation: nothing yet, or the last turn's role.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The turn that may follow each state, apart from a system turn at the start.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: What ends a conversation in each state: cost and inserted turns.
ENDINGS = {START: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}

FAULTS = ("blank", "duplicate", "truncated")
ORDER = ["turn", "role", "opening", "digest"]
STRETCH = 48  # turns that are searched at once


def _floor(turn: str) -> int:
    """The least that a turn costs: upper case marks one that must go, a digit one that
    breaks off."""
    return DELETE if turn.isupper() else BROKEN_OFF if turn.isdigit() else 0


def _edits(turn: str, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits possible before or on a turn: initial, cost, turns used up, next state."""
    yield "D", DELETE, 1, state
    yield "I", INSERT, 0, NEXT[state]
    if turn.isupper():
        return
    extra = _floor(turn)
    role = {"s": SYSTEM, "1": SYSTEM, "u": USER, "2": USER, "a": ASSISTANT, "3": ASSISTANT}.get(turn)
    if role == NEXT[state] or (role == SYSTEM and state == START):
        yield "K", KEEP + extra, 1, role
    yield "R", REROLE + extra, 1, NEXT[state]


@lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: str, endings: tuple[int, ...]) -> tuple[tuple[int, str, int], ...]:
    """For each state before a stretch of turns: the least cost, the edits and the state after
    it, if going on from each state costs ``endings``."""
    rest = [min(endings)]
    for turn in reversed(turns):
        rest.append(rest[-1] + _floor(turn))
    rest.reverse()
    known: dict[tuple[int, int], int] = {}  # failed searches: what is needed at least

    def search(at: int, state: int, budget: int) -> tuple[int, str | None, int]:
        if at == len(turns):
            return endings[state], "" if endings[state] <= budget else None, state
        needed = known.get((at, state), rest[at])
        if needed > budget:
            return needed, None, state
        least = None
        for initial, cost, step, after in _edits(turns[at], state):
            more, path, last = search(at + step, after, budget - cost)
            if path is not None:
                return cost + more, initial + path, last
            least = cost + more if least is None else min(least, cost + more)
        known[at, state] = least
        return least, None, state

    found = []
    for state in ENDINGS:
        bound, path, last = search(0, state, rest[0])
        while path is None:
            bound, path, last = search(0, state, bound)
        found.append((bound, path, last))
    return tuple(found)


def audit_turns(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a whole conversation.

    Long ones are searched in stretches from the end: each stretch starts from what the
    conversation behind it costs in each state, so the result is that of one search.
    """
    costs, plans = tuple(cost for cost, _ in ENDINGS.values()), []
    base = 0
    for end in range(len(turns), 0, -STRETCH):
        plans.append(cheapest_edits(turns[max(end - STRETCH, 0) : end], costs))
        least = min(cost for cost, _, _ in plans[-1])
        base += least
        costs = tuple(cost - least for cost, _, _ in plans[-1])
    state, edits = START, []
    for plan in reversed(plans):
        _, path, state = plan[state]
        edits.append(path)
    return base + costs[START], "".join(edits) + ENDINGS[state][1]


def _filled(turns: DataFrame) -> DataFrame:
    """The turns with null roles and texts as empty, and what orders turns of one number."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    return turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        F.substring(text, 1, 32).alias("opening"),
        F.md5(F.encode(text, "UTF-8")).alias("digest"),
    )


def _code(initial: str, fault: str | None) -> str:
    """One character for a turn: the role's initial if it is s, u or a, else x; in upper case
    if the turn must go, as a digit if it breaks off."""
    code = initial if initial in ("s", "u", "a") else "x"
    if fault == "truncated":
        return {"s": "1", "u": "2", "a": "3", "x": "4"}[code]
    return code.upper() if fault else code


COUNTS = ["gaps", *FAULTS, "illegal", "cost"]
REPORT = {**dict.fromkeys(COUNTS, "long"), "audit": "string"}


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``gaps`` in its turn numbers, its ``blank``, ``duplicate``
    and ``truncated`` turns (the first fault counts), ``illegal`` neighbours, and the ``cost``
    and ``audit`` (the edits' initials in order) of the cheapest repair.

    Input: ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Null roles
    and texts count as empty, null turn numbers come first; turns of one number are ordered by
    role, the first 32 characters of the text and a digest of it. Rows with a null id are one
    conversation. An empty table gives an empty result.
    """
    body = F.rtrim("text", F.lit(SPACES))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    rows = (
        _filled(turns)
        .select(
            *("conv_id", *ORDER),
            (body == "").alias("blank"),
            (~F.substring(body, -1, 1).isin(".", "!", "?")).alias("truncated"),
        )
        .repartition("conv_id")
        .withColumn("duplicate", F.row_number().over(same) > 1)
        .sortWithinPartitions("conv_id", *ORDER)
        .select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), *FAULTS)
    )
    return stream_groups(rows, _report, REPORT)


def _report(_, rows: Iterator[tuple]) -> Iterator[tuple]:
    codes, faults, illegal, numbers = [], dict.fromkeys(FAULTS, 0), 0, 0
    before = first = last = None
    for _, turn, initial, *marks in rows:
        fault = next((name for name, mark in zip(FAULTS, marks) if mark), None)
        if fault:
            faults[fault] += 1
        codes.append(_code(initial, fault))
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        if turn is not None and turn != last:
            first, last, numbers = turn if first is None else first, turn, numbers + 1
    gaps = last - first + 1 - numbers if numbers else 0
    yield gaps, *faults.values(), illegal, *audit_turns("".join(codes))


def _with_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Each conversation's report, followed by its turns in order."""
    report = F.struct(*COUNTS, "audit").alias("report")
    both = _filled(turns).unionByName(audits.select("conv_id", report), allowMissingColumns=True)
    return (
        both.repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("report").isNull(), *ORDER)
        .select("conv_id", "role", "text", "report")
    )


def _repaired(turns: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that the edits leave or add; the report comes first."""
    state = START
    for edit in next(turns)[3]["audit"]:
        _, role, text, _ = next(turns) if edit != "I" else (None, None, "", None)
        if edit == "D":
            continue
        state = SYSTEM if edit == "K" and role[0] == "s" else NEXT[state]
        yield role if edit == "K" else ROLES[state], text


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of every conversation after the edits of ``audit_conversations``: ``conv_id``,
    ``turn`` (from 0), ``role`` and ``text``. Inserted turns have an empty text."""

    def numbered(_, rows):
        return ((number, *turn) for number, turn in enumerate(_repaired(rows)))

    return stream_groups(_with_audits(turns, audits), numbered, {"turn": "long", "role": "string", "text": "string"}, 512)


def repair_digests(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The audit of every conversation in ``ids`` (``conv_id``), with ``repaired_sha256``: the
    SHA-256 of its repaired turns as lines ``role:text``.

    A conversation without turns needs no edits: its counts are 0, its audit is empty.
    """

    def digested(_, rows):
        report, digest = next(rows), hashlib.sha256()
        for number, (role, text) in enumerate(_repaired(chain([report], rows))):
            digest.update(f"{chr(10) if number else ''}{role}:{text}".encode())
        yield *report[3].values(), digest.hexdigest()

    audited = _with_audits(turns, audit_conversations(turns))
    found = stream_groups(audited, digested, {**REPORT, "repaired_sha256": "string"}).withColumnRenamed("conv_id", "of")
    nothing = {**dict.fromkeys(COUNTS, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    every = ids.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("of")), "left")
    return every.drop("of").na.fill(nothing)
