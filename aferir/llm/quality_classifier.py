"""Text quality from a small byte-level convolutional network.

A text is read as overlapping chunks of bytes. Learned filters slide over every chunk; the
strongest response of each filter in a chunk is kept, the chunks are averaged, and a
logistic unit turns the result into one probability. Besides the bytes, the filters see
where a byte repeats the one at the same place of the word before, which shows stuttering.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aferir.llm.batches import slices, text_bytes

BLOCK = 128  # a chunk is two neighbouring blocks, so chunks overlap by half
WIDTH = 8
STRIDE = 2
FILTERS = 8
_AT = np.arange(0, BLOCK, STRIDE)


def blocks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts laid out in whole blocks, padded with zero bytes: the bytes, the repeat marks,
    and the first block of each text (with the end)."""
    sizes = np.diff(offsets)
    counts = (sizes + WIDTH - 1) // BLOCK + 1
    edges = np.concatenate(([0], np.cumsum(counts)))
    laid = np.zeros(int(edges[-1]) * BLOCK + WIDTH, np.uint8)
    for start, size, at in zip(offsets.tolist(), sizes.tolist(), (edges[:-1] * BLOCK).tolist()):
        laid[at : at + size] = data[start : start + size]
    words = np.flatnonzero((laid[:-1] <= 32) & (laid[1:] > 32)) + 1
    marks = np.zeros(len(laid), np.float32)
    if len(words) > 1:
        back = np.repeat(np.diff(words), np.diff(np.append(words[1:], len(laid))))
        later = np.arange(words[1], len(laid))
        marks[words[1] :] = (laid[words[1] :] == laid[later - back]) & (laid[words[1] :] > 0)
    return laid, marks, edges


@dataclass
class QualityModel:
    """Filters over byte values and repeat marks, and the logistic unit over them."""

    taps: np.ndarray  # WIDTH x 256 x FILTERS
    repeats: np.ndarray  # WIDTH x FILTERS
    offset: np.ndarray  # FILTERS
    weights: np.ndarray  # FILTERS
    bias: float

    def responses(self, laid: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """Filter outputs: block x position in it x filter."""
        n = len(laid) - WIDTH
        out = np.broadcast_to(self.offset, (n // STRIDE, FILTERS)).copy()
        for k in range(WIDTH):
            out += self.taps[k].take(laid[k : k + n : STRIDE], axis=0)
            out += marks[k : k + n : STRIDE, None] * self.repeats[k]
        return out.reshape(-1, BLOCK // STRIDE, FILTERS)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each text."""
        laid, marks, edges = blocks(data, offsets)
        best = np.maximum(self.responses(laid, marks).max(1), 0)
        features = _chunk_means(best, edges)
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -50, 50)))


def _pairs(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each block's right neighbour in its chunk (the last block has itself), and
    the text of each block."""
    right = np.arange(1, edges[-1] + 1)
    right[edges[1:] - 1] -= 1
    return right, np.repeat(np.arange(len(edges) - 1), np.diff(edges))


def _chunk_means(best: np.ndarray, edges: np.ndarray) -> np.ndarray:
    right, _ = _pairs(edges)
    chunks = np.maximum(best, best[right])
    return np.add.reduceat(chunks, edges[:-1], axis=0) / np.diff(edges)[:, None]


def fit_quality(
    sample: list[tuple[str, int]],
    share: float = 0.5,
    epochs: int = 8,
    batch: int = 64,
    rate: float = 0.02,
    seed: int = 11,
) -> QualityModel:
    """Train the network with Adam on (text, label) pairs.

    ``share`` is the share of class 1 among the documents that will be scored; the bias is
    shifted to it from that of the sample. A sample of fewer than two classes gives a
    constant score.
    """
    random = np.random.default_rng(seed)
    labels = np.array([label for _, label in sample], dtype=np.float32)
    prior = np.log(max(share, 1e-3) / max(1 - share, 1e-3))
    params = [
        random.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
        random.normal(0, 0.1, (WIDTH, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        random.normal(0, 0.5, FILTERS).astype(np.float32),
        np.zeros((), np.float32),
    ]
    if len(set(labels.tolist())) < 2:
        params[3][:] = 0
        return QualityModel(*params[:4], prior)
    texts = [np.frombuffer(text.encode(), np.uint8) for text, _ in sample]
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(sample))
        for first in range(0, len(order), batch):
            rows = order[first : first + batch]
            offsets = np.concatenate(([0], np.cumsum([len(texts[i]) for i in rows])))
            laid, marks, edges = blocks(np.concatenate([texts[i] for i in rows]), offsets)
            model = QualityModel(*params[:4], float(params[4]))
            out = model.responses(laid, marks)
            where = out.argmax(1)
            best = np.take_along_axis(out, where[:, None], 1)[:, 0]
            kept = np.maximum(best, 0)
            features = _chunk_means(kept, edges)
            logit = features @ params[3] + params[4]
            error = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - labels[rows]) / len(rows)
            right, text_of = _pairs(edges)
            # Back through the mean, the chunk maxima and the rectifier to the best places.
            pull = (error / np.diff(edges))[text_of, None] * params[3]
            mine = kept >= kept[right]
            back = pull * mine
            np.add.at(back, right, pull * ~mine)
            back *= best > 0
            places = np.arange(len(where))[:, None] * BLOCK + _AT[where]
            grads = [np.zeros_like(p) for p in params]
            columns = np.broadcast_to(np.arange(FILTERS), places.shape)
            for k in range(WIDTH):
                flat = laid[places + k].astype(np.int64) * FILTERS + columns
                grads[0][k] = np.bincount(flat.ravel(), back.ravel(), 256 * FILTERS).reshape(256, FILTERS)
                grads[1][k] = (marks[places + k] * back).sum(0)
            grads[2], grads[3], grads[4] = back.sum(0), features.T @ error, error.sum()
            step += 1
            scale = rate * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for i, (grad, (mean, square)) in enumerate(zip(grads, state)):
                mean[...] = 0.9 * mean + 0.1 * grad
                square[...] = 0.999 * square + 0.001 * grad * grad
                params[i] = params[i] - (scale * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
    sampled = labels.mean()
    shift = prior - np.log(sampled / (1 - sampled))
    return QualityModel(*params[:4], float(params[4] + shift))


def keep_good(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores ``least`` or more."""

    def kept(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            parts = [model.score(data, offsets[a : b + 1]) for a, b in slices(offsets)]
            yield batch.filter(pa.array(np.concatenate([*parts, np.zeros(0)]) >= least))

    return docs.mapInArrow(kept, docs.schema)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely good) for every document.

    Only ``doc_id`` and ``text`` are read and only the text is scored; other columns are
    ignored. Null and empty texts get the score of a text without bytes. Repeated and null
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
