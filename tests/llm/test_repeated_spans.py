"""Removal of repeated strings against a plain version that looks up every string."""

import random

from aferir.llm.substring_dedup import SPAN, remove_repeated_spans


def plain_removal(texts):
    first, kept = {}, []
    for number, text in enumerate(texts):
        gone = bytearray(len(text))
        for at in range(len(text) - SPAN + 1):
            if first.setdefault(text[at : at + SPAN], number) < number:
                gone[at : at + SPAN] = b"\1" * SPAN
        kept.append(bytes(byte for byte, cut in zip(text, gone) if not cut))
    return kept


def removed_by_spark(spark, texts):
    docs = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = remove_repeated_spans(docs.repartition(5)).collect()
    return [bytes(row["kept"]) for row in sorted(rows)]


def test_mixed_and_periodic_text(spark):
    choose = random.Random(1)
    passages = ["".join(choose.choices("abcdefgh ", k=size)) for size in (30, 49, 50, 51, 90, 400)]
    passages += ["a" * 200, "ab" * 90, "abcdefghijklmnopqrstu" * 9, "-" * 70]
    texts = [
        "".join(
            choose.choice((choose.choice(passages), "".join(choose.choices("xyz", k=choose.randrange(80)))))
            for _ in range(choose.randrange(7))
        ).encode()
        for _ in range(300)
    ]
    assert removed_by_spark(spark, texts) == plain_removal(texts)


def test_header_in_ever_different_surroundings(spark):
    """A heading of 45 characters gives more than ten thousand phrases the same trigger."""
    choose = random.Random(2)
    words = ["".join(choose.choices("abcdefghijklmnop", k=40)) for _ in range(9000)]
    heading = "=== Terms and conditions of this web site ==="
    texts = [(choose.choice(words) + heading + choose.choice(words)).encode() for _ in range(12000)]
    assert removed_by_spark(spark, texts) == plain_removal(texts)
