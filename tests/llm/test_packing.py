"""Packed token pieces against the tokenizer library itself; the texts are made up."""

import os
import random
import string
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from aferir.llm import packing, tokens

VOCABULARY = "word_bpe_49k.json"
WORDS = "Der tag WAS a Long, été. ÉTÉ and; thé end? of! it's all. 数据。 👩‍👩‍👧 x́ <|endoftext|> I'll 3.14, 12:30! ... ΟΔΟΣ. İst ß ½".split()
ODD = ["", None, "   ", "a\x1cb \x1d c.", "a\u0085b\xa0c　d​e", "?!.x. .a A.B.", "\tEnd.\r\n\r\nEnd.\x0b", "́x ́.", "ªº. ʰ,", "\u212a \u212b. E\u0301T ǅ Σ ΑΣ, ŉ \ufb01", "ÀÉ. \u1e9e! Ⅷ ⓐ"]


def made_up_texts() -> list[str | None]:
    chance = random.Random(7)
    texts = [chance.choice([" ", "  ", "\n"]).join(chance.choices(WORDS, k=chance.randint(1, 90))) for _ in range(60)]
    return [*texts, *ODD, " ".join(chance.choices(WORDS, k=9000)), texts[0]]


def expected_ids() -> list[list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return [tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for text in made_up_texts()]


def test_pieces_hold_the_ids_of_the_library_and_sequences_have_no_gaps(spark):
    # Columns that do not belong to the operator, under names that it might use itself.
    rows = [(i, text, 1, 2, 3, 4, 5) for i, text in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cell int, first int, place int, sequence int, offset int")
    pieces = packing.token_pieces(docs, with_ids=True).join(docs.drop("text"), "doc_id")
    packed = packing.pack_pieces(pieces).collect()
    assert {(row["cell"], row["first"], row["place"], row["sequence"]) for row in packed} == {(1, 2, 3, 4)}
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in sorted(packed, key=lambda row: (row["doc_id"], row["piece"])):
        assert row["start"] == len(documents[row["doc_id"]]) and row["length"] == len(row["ids"]) <= 4096
        assert row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes())
        documents[row["doc_id"]] += row["ids"]
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert [documents[i] for i in range(len(rows))] == expected_ids()
    for parts in sequences.values():
        ends = [offset + length for offset, length in sorted(parts)]
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_forgotten_words_are_learnt_again(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 5)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        encoder = tokens.SpacelessEncoder(file.read(), False)
    found = [np.frombuffer(encoder.encode([text or ""])[0], "<u4").tolist() + [1] for text in made_up_texts()]
    assert found == expected_ids()


def test_letters_are_encoded_once_whatever_punctuation_follows():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        encoder = tokens.SpacelessEncoder(file.read(), False)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    text = " ".join(word + mark for word in ("Sample", "größer", "слово", "言葉") for mark in ["", *string.punctuation, "')", "'%s"])
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert [stem for stem in encoder.stems if stem.startswith("sample")] == ["sample"]
