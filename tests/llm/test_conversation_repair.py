"""Repairs of conversations against an exhaustive search; all turns are made up."""

import hashlib
import heapq
import itertools
import random

from aferir.llm import conversation_repair as repair


def cheapest(turns: str) -> tuple[int, str]:
    """Cost and edits by uniform-cost search over everything that can be done."""
    heap = [(0, "", 0, "")]
    seen = set()
    while True:
        cost, edits, at, roles = heapq.heappop(heap)
        last = roles[-1:]
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        following = {"": "us", "s": "u", "u": "a", "a": "u"}[last]
        heapq.heappush(heap, (cost + 3, edits + "I", at, roles + following[0]))
        if at == len(turns):
            continue
        turn = turns[at]
        heapq.heappush(heap, (cost + 4, edits + "D", at + 1, roles))
        if turn in "SUAX":
            continue
        extra = 3 if turn.isdigit() else 0
        role = dict(zip("1234", "suax")).get(turn, turn)
        if role in following:
            heapq.heappush(heap, (cost + extra, edits + "K", at + 1, roles + role))
        heapq.heappush(heap, (cost + extra + 3, edits + "R", at + 1, roles + following[0]))


def test_every_short_conversation_gets_the_cheapest_edits():
    for length in range(5):
        for turns in map("".join, itertools.product("suaxUX123", repeat=length)):
            assert repair.audit_turns(turns) == cheapest(turns), turns


def test_long_conversations_are_searched_in_stretches_without_loss():
    chance = random.Random(3)
    for _ in range(40):
        turns = "".join(chance.choices("suaxSU123", (1, 9, 9, 1, 1, 2, 1, 1, 2), k=chance.randint(40, 200)))
        assert repair.audit_turns(turns) == cheapest(turns), turns


def test_faults_are_counted_and_mended(spark):
    rows = [
        (1, None, None, "Null turn numbers come first."),
        (1, 0, "user", "Hello?"),
        (1, 0, "user", "Hello?"),
        (1, 3, "assistant", "Broken"),
        (1, 4, "user", " \t"),
        (2, 0, "user", "Fine."),
        (2, 1, "assistant", "Yes.\n"),
        (None, 7, "system", "Nobody."),
    ]
    turns = spark.createDataFrame(rows, "conv_id int, turn long, role string, text string").repartition(4)
    ids = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "conv_id int")
    found = {row["conv_id"]: row for row in repair.repair_digests(turns, ids).collect()}
    assert tuple(found[1])[1:8] == (2, 1, 1, 1, 2, 15, "DKDKD")
    assert tuple(found[2])[1:8] == (0, 0, 0, 0, 0, 0, "KK")
    assert found[2]["repaired_sha256"] == hashlib.sha256(b"user:Fine.\nassistant:Yes.\n").hexdigest()
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found[None]["audit"] == "D" and len(found) == 4
    mended = repair.repaired_turns(turns, repair.audit_conversations(turns)).where("conv_id = 2").collect()
    assert [tuple(row) for row in mended] == [(2, 0, "user", "Fine."), (2, 1, "assistant", "Yes.\n")]


def test_an_empty_table_gives_an_empty_result(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_digests(turns, turns).count() == 0
    assert repair.repaired_turns(turns, repair.audit_conversations(turns)).count() == 0
