"""Toxicity by the nearest labelled examples under TF-IDF cosine.

Terms are words and word beginnings that occur far more often in toxic texts of
the labelled sample. The second and third use of a term in a text count as terms
of their own: a word that clean texts use once may mark toxic ones that repeat
it. Examples are kept in an inverted index whose blocks know
the largest weight of every term: blocks are visited in order of the highest
cosine they could hold, and the search ends when no block can improve the
nearest neighbours, so they are exact. Neighbours vote by a power of their cosine.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.batches import map_batches, utf8
from nimbus.llm.samples import held_out, labelled_sample

#: ASCII letters in lower case, all other ASCII as blanks; bytes beyond ASCII stay.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
BLOCK = 64
NEIGHBOURS = 15
#: Neighbours vote by this power of their cosine, so that a few close ones outweigh many distant ones.
VOTE_POWER = 4
#: So many uses of a term in one text are told apart.
USES = 3
#: Weight of the rate among examples without any term, which settles documents without near examples.
PRIOR_WEIGHT = 0.2


def terms_of(word: bytes) -> list[bytes]:
    """A word and its beginnings of four to six bytes, marked as such."""
    return [word, *(word[:size] + b"*" for size in (4, 5, 6) if len(word) > size)]


def uses_of(text: bytes) -> list[bytes]:
    """The terms of a text, each followed by the number of its first, second or third use."""
    counts: Counter = Counter()
    for word, count in Counter(text.translate(WORD_BYTES).split()).items():
        for term in terms_of(word):
            counts[term] += count
    return [term + b"%d" % use for term, count in counts.items() for use in range(1, min(count, USES) + 1)]


class Terms(dict):
    """The known terms of a word, found once for each word."""

    def __init__(self, known: dict[bytes, int]):
        super().__init__()
        self.places: dict[bytes, list[tuple[int, int]]] = {}
        for term, place in known.items():
            self.places.setdefault(term[:-1], []).append((int(term[-1:]), place))

    def __missing__(self, word: bytes) -> tuple[bytes, ...]:
        if len(self) > 500_000:
            self.clear()
        self[word] = found = tuple(term for term in terms_of(word) if term in self.places)
        return found

    def count(self, text: bytes) -> Counter:
        """How often each known term occurs from its numbered use on."""
        counts = Counter(term for found in filter(None, map(self.__getitem__, text.translate(WORD_BYTES).split())) for term in found)
        return Counter({place: count - use + 1 for term, count in counts.items() for use, place in self.places[term] if count >= use})


@dataclass(frozen=True)
class ExampleIndex:
    """Weights of labelled examples by block and term."""

    known: dict[bytes, int]
    rarity: np.ndarray
    highest: np.ndarray
    blocks: list[dict[int, tuple[np.ndarray, np.ndarray]]]
    ids: np.ndarray
    toxic: np.ndarray
    prior: float

    def weights(self, counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        terms = np.array(sorted(counts), int)
        weight = (1 + np.log(np.array([counts[term] for term in terms.tolist()]))) * self.rarity[terms]
        return terms, weight / np.linalg.norm(weight)

    def score(self, counts: Counter) -> tuple[float, list[int]]:
        """The vote of the nearest examples and the ids of the three nearest."""
        if not counts or not self.blocks:
            return self.prior, []
        terms, weight = self.weights(counts)
        bounds = weight @ self.highest[terms]
        near = np.zeros(0)
        rows = np.zeros(0, int)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(near) == NEIGHBOURS and near[-1] >= bounds[block]:
                break
            cosine = np.zeros(BLOCK)
            for term, part in zip(terms.tolist(), weight, strict=True):
                if term in self.blocks[block]:
                    places, values = self.blocks[block][term]
                    cosine[places] += part * values
            found = np.flatnonzero(cosine)
            near, rows = np.append(near, cosine[found]), np.append(rows, found + block * BLOCK)
            order = np.lexsort((rows, -near))[:NEIGHBOURS]
            near, rows = near[order], rows[order]
        votes = near**VOTE_POWER
        vote = (votes @ self.toxic[rows] + PRIOR_WEIGHT * self.prior) / (votes.sum() + PRIOR_WEIGHT)
        return float(vote), self.ids[rows[:3]].tolist()


def _choose_terms(sample: DataFrame, most_terms: int) -> list[bytes]:
    """Terms that tell the classes apart, by the log of their odds times their share."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: list[tuple[bytes, int]] = []
        for text, target in zip(utf8(batch.column(0)), batch.column(1).to_pylist(), strict=True):
            found += [(term, target) for term in uses_of(text)]
        return pa.RecordBatch.from_arrays([pa.array([t for t, _ in found], pa.binary()), pa.array([y for _, y in found], pa.int32())], names=["term", "target"])

    counts = map_batches(sample.select("text", "target"), step, "term binary, target int").groupBy("term").agg(F.sum("target").alias("toxic"), F.sum(1 - F.col("target")).alias("clean"))
    sizes = sample.agg(F.sum("target"), F.sum(1 - F.col("target"))).first()
    toxic, clean = F.col("toxic") / max(1, sizes[0] or 0), F.col("clean") / max(1, sizes[1] or 0)
    gain = toxic * F.log((toxic + 1e-4) / (clean + 1e-4))
    chosen = counts.where((F.col("toxic") >= 4) & (toxic > 20 * clean)).orderBy(gain.desc(), "term").limit(most_terms)
    return [bytes(row.term) for row in chosen.select("term").collect()]


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = 12_000, most_terms: int = 2_000) -> ExampleIndex:
    """Index at most sample_rows labelled documents; term rarity is counted over all documents."""
    sample = labelled_sample(documents, labels, "toxic", sample_rows)
    known = {term: place for place, term in enumerate(_choose_terms(sample, most_terms))}

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms, totals = Terms(known), Counter()
        for text in utf8(batch.column(0)):
            totals.update(set(terms.count(text)))
        return pa.RecordBatch.from_arrays([pa.array([-1, *totals], pa.int32()), pa.array([batch.num_rows, *totals.values()], pa.int64())], names=["term", "documents"])

    seen = {row.term: row.documents for row in map_batches(documents.select("text"), count, "term int, documents long").groupBy("term").agg(F.sum("documents").alias("documents")).collect()}
    rarity = np.array([np.log((1 + seen.get(-1, 0)) / (1 + seen.get(term, 0))) + 1 for term in range(len(known))])

    def vectors(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms = Terms(known)
        found = [terms.count(text) for text in utf8(batch.column(1))]
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array([[*c] for c in found], pa.list_(pa.int32())), pa.array([[*c.values()] for c in found], pa.list_(pa.int32()))], names=["doc_id", "target", "terms", "counts"])

    rows = map_batches(sample.select("doc_id", "text", "target"), vectors, "doc_id long, target int, terms array<int>, counts array<int>").collect()
    bare = [row.target for row in rows if not row.terms]
    rows = sorted((row for row in rows if row.terms), key=lambda row: (row.target, row.terms[0], row.doc_id))
    index = ExampleIndex(known, rarity, np.zeros((len(known), -(-len(rows) // BLOCK))), [], np.array([row.doc_id for row in rows], int), np.array([row.target for row in rows], float), (sum(bare) + 0.5) / (len(bare) + 10))
    for start in range(0, len(rows), BLOCK):
        postings: dict[int, list[tuple[int, float]]] = {}
        for place, row in enumerate(rows[start : start + BLOCK]):
            for term, weight in zip(*index.weights(Counter(dict(zip(row.terms, row.counts, strict=True)))), strict=True):
                postings.setdefault(int(term), []).append((place, weight))
        index.blocks.append({term: (np.array([p for p, _ in found]), np.array([w for _, w in found])) for term, found in postings.items()})
        for term, found in postings.items():
            index.highest[term, start // BLOCK] = max(weight for _, weight in found)
    return index


def toxicity_scores(documents: DataFrame, index: ExampleIndex, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score, predicted and evidence (the nearest examples) of every document.

    Null and empty texts, like all texts without a known term, get the rate
    among such labelled examples.
    """
    sent = documents.sparkSession.sparkContext.broadcast(index)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms = Terms(sent.value.known)
        found = [sent.value.score(terms.count(text)) for text in utf8(batch.column(1))]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], pa.list_(pa.int64()))], names=["doc_id", "score", "evidence"])

    scored = map_batches(documents.select("doc_id", "text"), step, "doc_id long, score double, evidence array<long>")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence")
