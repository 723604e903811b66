"""The trie of conversation beginnings against a plain one; all turns are made up."""

import hashlib
import random

import pytest

from aferir.llm import conversation_trie as trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = {}, {}
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            node = tuple(turns[:depth])
            members.setdefault(node, []).append(conversation)
            children.setdefault(node, set())
            if depth:
                children[node[:-1]].add(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    rows = set()
    for node, found in members.items():
        ends = ",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(node))
        subtree = list(below(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n)
        rows.add((
            min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children[node]),
            sum(not children[n] for n in subtree), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def made_up(chance: random.Random, number: int) -> dict[int, list[tuple[str, str]]]:
    turns = [(role, text) for role in ("user", "assistant", "") for text in ("", "é", "one", "two ü")]
    found = {}
    for conversation in chance.sample(range(-200, 400_000), number):
        kind = chance.random()
        common = [("system", "Be brief."), ("user", "Hi")][: chance.randint(0, 2)] if kind < 0.7 else []
        found[conversation] = common + [chance.choice(turns) for _ in range(chance.randint(0, 6))]
        if kind > 0.9:
            found[conversation].append(("user", str(conversation)))
    return found


@pytest.mark.parametrize("loose", [False, True])
def test_nodes_match_a_plain_trie_however_loose_the_sketch(spark, monkeypatch, loose):
    if loose:  # few counters: most estimates are too high
        monkeypatch.setattr(trie, "BLOCK", 64)
        monkeypatch.setattr(trie, "MOST_CELLS", 64)
    conversations = made_up(random.Random(5), 400)
    rows = [(c, n, role or None, text or None, 1) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "A turn without a conversation.", 1))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 7]], "conv_id long").distinct()
    found = [tuple(row) for row in trie.conversation_trie(turns, ids).collect()]
    conversations.setdefault(7, [])
    assert len(found) == len(set(found)) and set(found) == plain_trie(conversations)


def test_one_conversation_and_none(spark):
    schema = "conv_id long, turn long, role string, text string"
    one = spark.createDataFrame([(3, None, "user", "Hi"), (3, 0, "assistant", "Yes")], schema)
    found = {tuple(row) for row in trie.conversation_trie(one, one).collect()}
    assert found == plain_trie({3: [("user", "Hi"), ("assistant", "Yes")]})
    assert trie.conversation_trie(one.limit(0), one.limit(0)).count() == 0
