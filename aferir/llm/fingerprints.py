"""Document fingerprints by consistent weighted sampling.

A text is its words, weighted by how often they occur. Each word draws gamma and uniform
numbers from its hash, which turn its weight into a level and a rank; the word of the lowest
rank is the sample. Two texts agree on a sample with a probability equal to their generalised
Jaccard similarity (shared weight over joint weight). Words are dealt into bins and every bin
yields one sample, so a word is weighed once, not once per sample.
All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 64  # one bit each in the mask of filled bins
_RANK_STEPS = 1 << 20  # ranks are compared in steps of a millionth


def _uniform(word: Column, number: int) -> Column:
    """A number in (0, 1) drawn from a word's hash."""
    return (F.shiftrightunsigned(F.xxhash64(word, F.lit(number)), 11) + 0.5) / float(1 << 53)


def _sample(word: Column, weight: Column) -> Column:
    """Rank of a weighted word, with the word and its level in the low bits."""
    scale = -F.log(_uniform(word, 1) * _uniform(word, 2))  # gamma(2, 1)
    shift = _uniform(word, 3)
    level = F.floor(F.log(weight) / scale + shift)
    rank = F.log(-F.log(_uniform(word, 4) * _uniform(word, 5))) - scale * (level - shift + 1)
    steps = F.greatest(F.lit(0.0), F.least((rank + 1000) * _RANK_STEPS, F.lit(2.0**31 - 1))).cast("long")
    name = F.xxhash64(word, level).bitwiseAND(F.lit((1 << 32) - 1))
    return F.when(weight > 0, F.shiftleft(steps, 32).bitwiseOR(name))


def signatures(rows: DataFrame, keys: list[str], texts: list[str]) -> DataFrame:
    """Fingerprint one or more text columns of each row: ``keys`` and, for each text column,
    ``<name>_signature`` with its samples and a mask of the bins they fill.

    ``keys`` must identify a row. If ``rows`` are already distributed by some of the keys (as
    after a join or window), no words are shuffled. Null and empty texts have no samples;
    rows in which no text has a word are left out. Equal texts have equal signatures.
    """
    named = F.array(*[F.struct(F.lit(i).alias("of"), F.col(name).alias("text")) for i, name in enumerate(texts)])
    words = (
        rows.select(*keys, F.explode(named).alias("t"))
        .select(*keys, F.col("t.of").alias("of"), F.explode(F.split("t.text", r"\s+")).alias("word"))
        .where("word != ''")
        .select(*keys, "of", F.xxhash64("word").alias("word"))
    )
    numbers = range(len(texts))
    weights = words.groupBy(*keys, "word").agg(*[F.count_if(F.col("of") == i).alias(f"w{i}") for i in numbers])
    bins = weights.groupBy(*keys, F.pmod("word", F.lit(BINS)).alias("bin")).agg(
        *[F.min(_sample(F.col("word"), F.col(f"w{i}"))).alias(f"s{i}") for i in numbers]
    )
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bin").cast("int"))
    return bins.groupBy(*keys).agg(
        *[
            F.struct(
                F.array_sort(F.collect_list(f"s{i}")).alias("samples"),
                F.coalesce(F.bit_or(F.when(F.col(f"s{i}").isNotNull(), bit)), F.lit(0)).alias("bins"),
            ).alias(f"{name}_signature")
            for i, name in enumerate(texts)
        ]
    )


def likeness(a: Column, b: Column) -> Column:
    """Estimated generalised Jaccard similarity of two signatures: the share of equal samples
    among the bins that either fills. Two texts without words are alike (1)."""
    filled = F.bit_count(a["bins"].bitwiseOR(b["bins"]))
    same = F.size(F.array_intersect(a["samples"], b["samples"]))
    return F.coalesce(F.when(filled > 0, same / filled), F.lit(1.0))


def fingerprint(signature: Column) -> Column:
    """A signature as text: eight hexadecimal digits for each sample."""
    low = F.transform(signature["samples"], lambda s: F.lpad(F.hex(s.bitwiseAND(F.lit((1 << 32) - 1))), 8, "0"))
    return F.coalesce(F.array_join(low, ""), F.lit(""))
