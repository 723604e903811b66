"""The corpus operators on small texts made up for the tests, with odd rows, against
brute-force versions."""

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aferir.llm import byte_bpe, fingerprints, line_dedup, near_dedup, packing, quality_rules, sharding
from aferir.llm import quality_classifier, substring_dedup, toxicity

WORDS = "der Tag was a long été and thé end of it all 数据 👩‍👩‍👧 x́ <|endoftext|> I'll don't 12345".split()


def made_up_texts() -> list[tuple[int, str | None]]:
    chance = random.Random(4)
    texts = [" ".join(chance.choice(WORDS) for _ in range(chance.randint(1, 150))) for _ in range(30)]
    texts += ["", None, " ", "\n\n", "   a  b \t\n c  ", "  x \x1c y", "aaaa" * 200, texts[3], texts[3]]
    texts += [texts[4] + " " + texts[5], "x" + texts[6][10:], texts[7] + " " + "lang " * 3000]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, 1.0, 2) for i, text in made_up_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, shard int").repartition(3)


OPERATORS = {
    "shards": sharding.balanced_shards,
    "rules": quality_rules.rule_ledger,
    "tokens": lambda d: byte_bpe.decode_ids(byte_bpe.encode_texts(d)),
    "packing": lambda d: packing.pack_pieces(packing.token_pieces(d)),
    "lines": line_dedup.drop_repeated_lines,
    "near": near_dedup.near_duplicate_classes,
    "spans": substring_dedup.remove_repeated_spans,
    "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity([])),
    "quality": lambda d: quality_classifier.score_quality(d, quality_classifier.fit_quality([])),
    "fingerprints": lambda d: fingerprints.signatures(d, ["doc_id"], ["text"]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_an_empty_result(docs, name):
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_equal_texts_share_a_shard_and_shards_are_even(docs):
    rows = sharding.balanced_shards(docs, 4).collect()
    texts, slots, homes, sizes = dict(made_up_texts()), defaultdict(list), defaultdict(set), defaultdict(int)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
        homes[texts[row["doc_id"]] or ""].add(row["shard"])
        sizes[texts[row["doc_id"]] or ""] += row["size"]
    assert len(rows) == len(texts) and all(len(home) == 1 for home in homes.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    largest, second = sorted(sizes.values())[:-3:-1]
    heaviest = max(sum(row["size"] for row in rows if row["shard"] == shard) for shard in slots)
    assert heaviest <= max(largest, sum(sizes.values()) / 4 + second)


def test_token_ids_match_the_rank_table_and_decode_exactly(docs):
    import base64

    import tiktoken

    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    other = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = dict(made_up_texts())
    for row in byte_bpe.decode_ids(byte_bpe.encode_texts(docs)).collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == other.encode_ordinary(text)
        assert bytes(row["bytes"]).decode() == text
        assert row["starts"] == other.decode_with_offsets(row["ids"])[1]


def test_pieces_fill_sequences_without_gaps(docs):
    sequences = defaultdict(list)
    for row in packing.pack_pieces(packing.token_pieces(docs, capacity=64), capacity=64).collect():
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        ends = [0] + list(np.cumsum([length for _, length in sorted(pieces)]))
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 64
    left: list[int] = []  # first fit, longest first, needs at least as many
    for length in sorted((length for pieces in sequences.values() for _, length in pieces), reverse=True):
        place = next((i for i, room in enumerate(left) if room >= length), None)
        if place is None:
            left.append(64 - length)
        else:
            left[place] -= length
    assert len(sequences) <= len(left)


def test_spans_known_from_smaller_ids_go(docs):
    first: dict[bytes, int] = {}
    rows = {row["doc_id"]: row for row in substring_dedup.remove_repeated_spans(docs).collect()}
    for number, text in made_up_texts():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], number) < number:
                gone[at : at + 50] = b"\1" * 50
        assert bytes(rows[number]["kept"]) == bytes(c for c, g in zip(data, gone) if not g)
        assert rows[number]["n_spans"] == len([run for run in bytes(gone).split(b"\0") if run])


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distance_and_candidates_are_complete(spark):
    chance = random.Random(2)
    lines = {"".join(chance.choice("aebné") for _ in range(chance.randint(6, 10))) for _ in range(150)}
    lines |= {line[:3] + line[4:] for line in list(lines)[:40]}
    table = spark.createDataFrame([(line,) for line in sorted(lines)], "line string")
    table = table.withColumn("id", F.xxhash64("line"))
    names = {row["line"]: row["id"] for row in table.collect()}
    found = {frozenset(row) for row in line_dedup.near_line_pairs(line_dedup.lines_sharing_segments(table, 2), 2).collect()}
    pairs = [(a, b) for a in sorted(lines) for b in sorted(lines) if a < b]
    near = {(a, b) for a, b in pairs if _edits(a, b) <= 2}
    assert near and all(frozenset((names[a], names[b])) in found for a, b in near)
    sample = spark.createDataFrame(pairs[::7] + [("", ""), ("", "ab"), ("abc", "")], "a string, b string")
    for row in sample.withColumn("near", line_dedup.within_edits(F.col("a"), F.col("b"), 2)).collect():
        assert row["near"] == (_edits(row["a"], row["b"]) <= 2)


def test_near_copies_form_classes_and_others_stay_alone(spark):
    chance = random.Random(9)
    base = [f"w{chance.randint(0, 10**6)}" for _ in range(300)]
    rows = [(i, " ".join(base[:at] + ["other"] + base[at + 1 :])) for i, at in enumerate(range(0, 300, 15))]
    rows += [(100 + i, " ".join(chance.sample(base, 300))) for i in range(5)]
    found = near_dedup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    classes = {row["doc_id"]: row["class_id"] for row in found.collect()}
    assert {classes[i] for i in range(20)} == {0}
    assert all(classes[i] == i for i in range(100, 105))


def _classes_by_brute_force(texts):
    """Components of all pairs that share a sketch and are near, and each text's near texts."""
    values = [near_dedup.numbered(near_dedup.shingles(np.frombuffer(t.encode(), np.uint8))) for t in texts]
    sketches = [set(near_dedup.sketches(v).tolist()) for v in values]
    classes, links = list(range(len(texts))), [0] * len(texts)
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sketches[i] & sketches[j] and near_dedup.alignment_similarity(values[i], values[j], 0.8):
            links[i], links[j] = links[i] + 1, links[j] + 1
            low, high = sorted((classes[i], classes[j]))
            classes = [low if c == high else c for c in classes]
    return {i: (classes[i], links[i]) for i in range(len(texts))}


def _found_classes(spark, texts):
    found = near_dedup.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return {row["doc_id"]: (row["class_id"], row["links"]) for row in found.collect()}


def test_edited_copies_of_an_absent_text_are_all_compared(spark):
    chance = random.Random(3)
    base = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(250):
        edited = set(chance.sample(range(300), chance.randint(4, 9)))
        texts.append(" ".join(f"x{chance.random()}" if i in edited else word for i, word in enumerate(base)))
    assert _found_classes(spark, texts) == _classes_by_brute_force(texts)


def test_near_texts_on_a_common_template_are_found(spark):
    chance = random.Random(8)
    template = [f"w{i}" for i in range(255)]
    texts = []
    for pair in range(150):
        words = template + [f"x{pair}.{i}" for i in range(45)]
        edited = set(chance.sample(range(300), 6))
        texts += [" ".join(words), " ".join(f"y{pair}.{i}" if i in edited else word for i, word in enumerate(words))]
    assert _found_classes(spark, texts) == _classes_by_brute_force(texts)


def test_alignment_agrees_with_a_full_table():
    chance = np.random.default_rng(1)
    for _ in range(200):
        a = chance.integers(0, 30, chance.integers(1, 40)).astype(np.uint64)
        b = np.delete(a, chance.integers(0, len(a), 2)) if len(a) > 3 else a
        b = np.insert(b, chance.integers(0, len(b) + 1), 99)
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        exact = table[-1, -1] / (len(a) + len(b) - table[-1, -1])
        assert near_dedup.alignment_similarity(a, b, 0.6) == pytest.approx(exact if exact >= 0.6 else 0)


def test_documents_without_an_id_stay_whole(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([(1, passage), (None, passage), (None, None)], "doc_id long, text string")
    rows = substring_dedup.remove_repeated_spans(docs).collect()
    found = sorted((row["doc_id"] or 0, row["n_bytes"], row["n_removed"], bytes(row["kept"]).decode()) for row in rows)
    assert found == [(0, 0, 0, ""), (0, len(passage), 0, passage), (1, len(passage), 0, passage)]


def test_only_characters_at_a_cut_are_dropped(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    # Made up for the test: U+FFFD as crawled, and letters that share their first byte.
    texts = ["clean \ufffd text", f"{passage}\u00e9 one", f"\ufffd {passage}\u00e8 two"]
    rows = [(i, text, "de", "web") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {row["doc_id"]: row["text"] for row in corpus_pipeline.drop_repeated_spans(spark, docs, "").collect()}
    assert found == {0: texts[0], 1: texts[1], 2: "\ufffd  two"}


def test_classifiers_learn_misspelt_words_and_stutter(spark):
    chance = random.Random(5)
    plain = [" ".join(f"{chance.choice('bdfgklm')}{chance.choice('aeiou')}{chance.choice('nrst')}" for _ in range(60)) for _ in range(300)]
    rude = [text.replace(text[:3], "grumblefink") + " grumblefinks" * 3 for text in plain[:150]]
    model = toxicity.fit_toxicity([(t, 1) for t in rude[:100]] + [(t, 0) for t in plain[150:250]], epochs=40)
    table = spark.createDataFrame([(0, plain[260] + " grumblefonk grrumblefink" * 3), (1, plain[261]), (2, None)], "doc_id long, text string")
    scores = {row["doc_id"]: row["score"] for row in toxicity.score_toxicity(table, model).collect()}
    assert scores[0] > 0.5 > scores[1] and 0 <= scores[2] <= 1
    stutter = [" ".join(word for word in text.split()[:9] for _ in range(9)) for text in plain[:100]]
    model = quality_classifier.fit_quality([(t, 0) for t in stutter[:80]] + [(t, 1) for t in plain[100:180]])
    table = spark.createDataFrame([(0, stutter[90]), (1, plain[190])], "doc_id long, text string")
    scores = {row["doc_id"]: row["score"] for row in quality_classifier.score_quality(table, model).collect()}
    assert scores[0] < 0.5 < scores[1]
