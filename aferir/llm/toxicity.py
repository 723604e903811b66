"""Toxicity scores from subword-bag embeddings.

A text is the bag of the character n-grams of its words. Their embeddings are averaged and
fed to a linear softmax; both are trained together. Misspelt or inflected words share most
n-grams with the words they come from, so they score alike without having been seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aferir.llm.batches import slices, text_bytes

BITS = 18
SIZES = (3, 4, 5)
_SPACE = 32
#: Lower case for ASCII letters; other ASCII characters separate words.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = _SPACE
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


def subwords(data: np.ndarray, offsets: np.ndarray):
    """For each n-gram size, yield its start positions and buckets over joined texts.

    ``data`` and ``offsets`` are UTF-8 texts laid end to end; each gets a space before it.
    An n-gram may begin or end with the space next to a word but never holds one inside.
    Also returns, first, the start of each text (and the end of the last).
    """
    starts = offsets[:-1] - offsets[0]
    folded = np.insert(_FOLD[data[offsets[0] : offsets[-1]]], starts, _SPACE)
    folded = np.append(folded, np.full(SIZES[-1], _SPACE, np.uint8))
    edges = offsets - offsets[0] + np.arange(len(offsets))
    yield edges
    inner = folded != _SPACE
    code = folded.astype(np.uint32) + np.uint32(1)
    n, hashed, whole = edges[-1], code[: edges[-1]], None
    for size in range(2, SIZES[-1] + 1):
        hashed = hashed * np.uint32(0x01000193) + code[size - 1 : size - 1 + n]
        if size > 2:
            last = inner[size - 2 : size - 2 + n]
            whole = last if whole is None else whole & last
        if size in SIZES:
            at = np.flatnonzero(whole)
            mixed = hashed[at]
            mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            yield at, mixed >> np.uint32(32 - BITS)


@dataclass
class ToxicityModel:
    """Log-odds contribution of each n-gram bucket, and the bias. (The softmax is linear in
    the averaged embeddings, so each bucket's embedding reduces to one number.)"""

    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each text."""
        grams = subwords(data, offsets)
        edges = next(grams)
        total, count = np.zeros(len(edges) - 1), np.zeros(len(edges) - 1)
        for at, buckets in grams:
            bounds = np.searchsorted(at, edges)
            sums = np.concatenate(([0.0], np.cumsum(self.weights[buckets], dtype=np.float64)))
            total += np.diff(sums[bounds])
            count += np.diff(bounds)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -50, 50)))


def _bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and the share of its n-grams in each."""
    data = np.frombuffer(text.encode(), np.uint8)
    grams = subwords(data, np.array([0, len(data)]))
    next(grams)
    buckets, counts = np.unique(np.concatenate([b for _, b in grams]), return_counts=True)
    return buckets.astype(np.int64), counts / max(counts.sum(), 1)


def fit_toxicity(
    sample: list[tuple[str, int]],
    share: float = 0.5,
    dimensions: int = 4,
    epochs: int = 15,
    batch: int = 32,
    rate: float = 500.0,
    least_texts: int = 3,
    seed: int = 7,
) -> ToxicityModel:
    """Train embeddings and softmax together by gradient descent on (text, label) pairs.

    N-grams found in fewer than ``least_texts`` texts of the sample stay neutral. ``share``
    is the share of class 1 among the documents that will be scored; the bias is shifted to
    it from that of the sample. A sample of fewer than two classes gives a constant score.
    """
    labels = np.array([label for _, label in sample], dtype=np.int64)
    prior = np.log(max(share, 1e-3) / max(1 - share, 1e-3))
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), prior)
    bags = [_bag(text) for text, _ in sample]
    texts_with = np.bincount(np.concatenate([buckets for buckets, _ in bags]), minlength=1 << BITS)
    common = np.flatnonzero(texts_with >= least_texts)
    place = np.full(1 << BITS, -1)
    place[common] = np.arange(len(common))
    bags = [(place[b][place[b] >= 0], c[place[b] >= 0]) for b, c in bags]
    random = np.random.default_rng(seed)
    table = np.zeros((dimensions, len(common)))
    softmax = random.normal(0, 1, (dimensions, 2))
    bias = np.zeros(2)
    steps, step = epochs * -(-len(sample) // batch), 0
    for _ in range(epochs):
        order = random.permutation(len(sample))
        for first in range(0, len(order), batch):
            rows = order[first : first + batch]
            grams = np.concatenate([bags[i][0] for i in rows])
            part = np.concatenate([bags[i][1] for i in rows])
            text_of = np.repeat(np.arange(len(rows)), [len(bags[i][0]) for i in rows])
            bag = np.stack([np.bincount(text_of, part * e[grams], len(rows)) for e in table], axis=1)
            logits = bag @ softmax + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(rows)), labels[rows]] -= 1
            pull = error @ softmax.T
            left = 1 - step / steps
            for d in range(dimensions):
                table[d] -= rate * left * np.bincount(grams, part * pull[text_of, d], len(common))
            softmax -= 0.1 * left * (bag.T @ error) / len(rows)
            bias -= 0.1 * left * error.mean(0)
            step += 1
    weights = np.zeros(1 << BITS, np.float32)
    weights[common] = (softmax[:, 1] - softmax[:, 0]) @ table
    sampled = labels.mean()
    shift = prior - np.log(sampled / (1 - sampled))
    return ToxicityModel(weights, float(bias[1] - bias[0] + shift))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) for every document.

    Only ``doc_id`` and ``text`` are read and only the text is scored; other columns are
    ignored. Null and empty texts get the score of a text without words. Repeated and null
    ids keep their rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scored(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            parts = [model.score(data, offsets[a : b + 1]) for a, b in slices(offsets)]
            scores = pa.array(np.concatenate([*parts, np.zeros(0)]), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")


def with_decision(scores: DataFrame, threshold: float) -> DataFrame:
    """Add ``predicted``: 1 where the score reaches the threshold, else 0."""
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
