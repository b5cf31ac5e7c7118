"""Text quality by gradient-boosted trees over document statistics.

The trees are learnt from histograms of a bounded sample of labelled documents
and flattened into arrays, so a batch of documents walks through all trees by
numpy indexing, one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.batches import map_batches, utf8
from nimbus.llm.samples import held_out, labelled_sample

#: Class of each byte: lower case, upper case, digit, white space, sentence marks, other ASCII, beyond ASCII.
BYTE_CLASS = np.full(256, 5, np.uint8)
BYTE_CLASS[97:123], BYTE_CLASS[65:91], BYTE_CLASS[48:58], BYTE_CLASS[128:] = 0, 1, 2, 6
BYTE_CLASS[[9, 10, 11, 12, 13, 32]] = 3
BYTE_CLASS[list(b".,;:?'\"()-")] = 4
#: Most bytes of the pieces in which distinct words are counted.
PIECE_BYTES = 2000


def distinct_shares(text: bytes) -> list[float]:
    """The share of distinct words in each of the equal pieces that make up a text."""
    count = max(1, -(-len(text) // PIECE_BYTES))
    size = max(1, -(-len(text) // count))
    pieces = [text[i * size : (i + 1) * size].split() for i in range(count)]
    return [len(set(words)) / max(1, len(words)) for words in pieces]


def statistics(text: bytes) -> list[float]:
    """Shares of byte classes, length, word length, repeated and distinct words; the last two over the pieces of a text."""
    size = max(1, len(text))
    shares = np.bincount(BYTE_CLASS[np.frombuffer(text, np.uint8)], minlength=7) / size
    words = text.split()
    count = max(1, len(words))
    again = sum(map(bytes.__eq__, words, words[1:]))
    distinct = distinct_shares(text)
    return [*shares, np.log1p(len(text)), size / count, again / count, len(set(words)) / count**0.8, sum(distinct) / len(distinct), min(distinct)]


@dataclass(frozen=True)
class Trees:
    """Full binary trees as arrays of shape (trees, nodes); children of node i are 2i+1 and 2i+2."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        index = np.arange(len(rows))
        inner = self.features.shape[1]
        for features, thresholds, values in zip(self.features, self.thresholds, self.values, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (rows[index, features[node]] > thresholds[node])
            total += values[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, target: np.ndarray, trees: int = 60, depth: int = 3, bins: int = 64, rate: float = 0.2) -> Trees:
    """Boost trees on the logistic loss; splits are searched in histograms of quantile bins."""
    if not len(rows) or target.min() == target.max():
        level = float(target.mean()) if len(rows) else 0.5
        level = min(max(level, 0.01), 0.99)
        return Trees(np.zeros((0, 2**depth - 1), int), np.zeros((0, 2**depth - 1)), np.zeros((0, 2**depth)), float(np.log(level / (1 - level))))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(edge, column, side="left") for edge, column in zip(edges, rows.T, strict=True)], axis=1)
    start = float(np.log(target.mean() / (1 - target.mean())))
    total, inner = np.full(len(rows), start), 2**depth - 1
    features, thresholds, values = np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = target - chance, chance * (1 - chance)
        node = np.zeros(len(rows), int)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            for feature, edge in enumerate(edges):
                if not len(edge):
                    continue
                cell = (node - first) * bins + binned[:, feature]
                left = [np.bincount(cell, weights, width * bins).reshape(width, bins).cumsum(axis=1) for weights in (slope, curve)]
                whole = [part[:, -1:] for part in left]
                gain = sum(a**2 / (b + 1) for a, b in (left, [w - part for w, part in zip(whole, left, strict=True)])) - whole[0] ** 2 / (whole[1] + 1)
                gain = gain[:, : len(edge)]
                cut = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(width), cut] > best + 1e-9)
                best[better] = gain[better, cut[better]]
                features[tree, first + better], thresholds[tree, first + better] = feature, edge[cut[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[tree, node]] > thresholds[tree, node])
        leaf = node - inner
        values[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        total += values[tree, leaf]
    return Trees(features, thresholds, values, start)


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> Trees:
    """Learn from at most sample_rows labelled documents; only their statistics reach the driver."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [statistics(text) for text in utf8(batch.column(0))]
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], names=["row", "target"])

    sample = map_batches(labelled_sample(documents, labels, "quality", sample_rows).select("text", "target"), step, "row array<double>, target int").toPandas()
    rows = np.array(sample["row"].tolist()) if len(sample) else np.zeros((0, 1))
    return fit_trees(rows, sample["target"].to_numpy(float))


def quality_scores(documents: DataFrame, trees: Trees, threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted of every document; null texts count as empty."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = trees.scores(np.array([statistics(text) for text in utf8(batch.column(1))]))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    scored = map_batches(documents.select("doc_id", "text"), step, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, trees: Trees, threshold: float = 0.7) -> DataFrame:
    """The rows whose text scores at least the threshold, with all their columns."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = utf8(batch.column(batch.schema.get_field_index("text")))
        return batch.filter(pa.array(trees.scores(np.array([statistics(text) for text in texts])) >= threshold))

    return map_batches(documents, step, documents.schema)
