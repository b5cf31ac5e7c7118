"""Texts scored by a language model whose counts of words and word pairs live in a Bloom filter.

The filter holds a word or pair once for each level up to that of its count.
Levels grow by half, so frequent pairs take few entries. Asking for one level
after another until one is missing gives the count back, nearly. The filter
takes bits in proportion to what it holds; it is built in pages, one task each,
and sent to the workers in parts of bounded size. A table keeps the exact counts
of single words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.batches import group_starts, map_batches, mix, starts_of
from nimbus.sources.workspace import new_workdir

#: Closes every text and stands before its first word; no word holds a line break.
END = "\n"
#: The smallest count of each level from 1 on.
LEVELS = np.unique(np.ceil(1.5 ** np.arange(100)))
#: The mean of the counts that share a level; level 0 is for what was never seen.
COUNTS = np.concatenate([[0], (LEVELS[:-1] + LEVELS[1:] - 1) / 2])
BITS_PER_ENTRY, PROBES = 10, 4
#: Bytes of text for each page of the filter; they have fewer words than half as many.
PAGE_TEXT = 2**21
#: Words with this share of all tokens are counted exactly in every task; there are at most 2**20 of them.
FREQUENT = 2.0**-20
#: Weight of the pair's share against that of the word alone.
PAIR_WEIGHT = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """Exact counts of single words (word, n) with their totals, and the pages of the filter (page, bits)."""

    words: DataFrame
    n_tokens: int
    n_words: int
    pages: DataFrame
    n_pages: int


class Tokens:
    """The tokens of some texts in a row: words in lower case, and END after each text.

    Hashes of words are even, those of pairs odd. number tells the distinct words apart, hashes has the hash of each of these,
    sizes the tokens of each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        found = parts.flatten().dictionary_encode()
        words = found.dictionary.to_numpy(zero_copy_only=False)
        number = found.indices.to_numpy()
        real = (words != "")[number]
        text = np.repeat(np.arange(len(texts)), parts.value_lengths().to_numpy())
        self.sizes = np.bincount(text[real], minlength=len(texts)) + 1
        self.number = np.full(int(self.sizes.sum()), len(words))
        is_word = np.ones(len(self.number), bool)
        is_word[np.cumsum(self.sizes) - 1] = False
        self.number[is_word] = number[real]
        self.hashes = hash_array(np.append(words, END), categorize=False) & ~np.uint64(1)

    def pairs(self) -> np.ndarray:
        """A hash of every token and the one before it; END stands before the first."""
        own = self.hashes[self.number]
        return mix(own + mix(np.roll(own, 1))) | np.uint64(1)


def _page_of(grams: np.ndarray, n_pages: int) -> np.ndarray:
    """Pages hold equal ranges of hashes, in order."""
    return ((grams >> np.uint64(32)) * np.uint64(n_pages) >> np.uint64(32)).astype(np.int64)


def _place(grams: np.ndarray, levels: np.ndarray | int, probe: int, sizes: np.ndarray | int) -> np.ndarray:
    """The bit of its page that a probe for a gram and level looks at."""
    salt = np.atleast_1d(levels).astype(np.uint64) * np.uint64(PROBES) + np.uint64(probe)
    return (mix(grams ^ mix(salt)) % np.asarray(sizes, np.uint64)).astype(np.int64)


@dataclass(frozen=True)
class FilterPart:
    """Some of the filter's pages, numbered from first on: where each begins and how many bits it has."""

    first: int
    n_pages: int
    starts: np.ndarray
    sizes: np.ndarray
    bits: np.ndarray

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The level of each gram; 0 if this part doesn't hold it."""
        found = np.zeros(len(grams), np.uint8)
        page = _page_of(grams, self.n_pages) - self.first
        asked = np.flatnonzero((page >= 0) & (page < len(self.sizes)))
        asked = asked[self.sizes[page[asked]] > 0]
        for level in range(1, len(COUNTS)):
            for probe in range(PROBES):
                at = page[asked]
                place = self.starts[at] + _place(grams[asked], level, probe, self.sizes[at])
                asked = asked[(self.bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)]
            if not len(asked):
                break
            found[asked] = level
        return found


def _build_page(page: pa.Table) -> pa.Table:
    """Merge the counts of one page, set the bits of every gram up to its level, and list the counts of words."""
    joined = [np.frombuffer(b"".join(page.column(name).to_pylist()), kind) for name, kind in (("grams", np.uint64), ("counts", np.uint32))]
    grams, at = np.unique(joined[0], return_inverse=True)
    counts = np.bincount(at, joined[1]).astype(np.int64)
    levels = np.searchsorted(LEVELS, counts, side="right")
    bits = np.zeros(-(-int(levels.sum()) * BITS_PER_ENTRY // 8) * 8, bool)
    for level in range(1, int(levels.max()) + 1):
        for probe in range(PROBES):
            bits[_place(grams[levels >= level], level, probe, len(bits))] = True
    word = grams % np.uint64(2) == 0
    words = pa.StructArray.from_arrays([pa.array(grams[word].view(np.int64)), pa.array(counts[word])], names=["word", "n"])
    words = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
    return pa.table({"page": page.column("page")[:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary()), "words": words})


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Count the words and word pairs of all texts; null texts count as empty."""
    spark = documents.sparkSession
    n_pages = 1 + (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PAGE_TEXT

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = Tokens(batch.column(0))
        grams, counts = np.unique(np.concatenate([tokens.hashes[tokens.number], tokens.pairs()]), return_counts=True)
        pages = _page_of(grams, n_pages)
        starts = group_starts([pages])
        parts = [pa.array([part.tobytes() for part in np.split(values, starts[1:])], pa.binary()) for values in (grams, counts.astype(np.uint32))]
        return pa.RecordBatch.from_arrays([pa.array(pages[starts]), *parts], names=["page", "grams", "counts"])

    counted = map_batches(documents.select("text"), count, "page long, grams binary, counts binary").groupBy("page")
    written = new_workdir(spark, "language-model")
    counted.applyInArrow(_build_page, "page long, bits binary, words array<struct<word: long, n: long>>").write.parquet(written)
    pages = spark.read.parquet(written)
    words = pages.select(F.inline("words"))
    totals = words.agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).first()
    return LanguageModel(words, totals.tokens or 0, totals.words, pages.select("page", "bits"), n_pages)


def _filter_parts(model: LanguageModel, part_bytes: int) -> Iterator[tuple[FilterPart, bool]]:
    """The filter in parts of about part_bytes at most, each with whether it is the last."""
    total = model.pages.agg(F.sum(F.octet_length("bits"))).first()[0] or 0
    count = min(model.n_pages, max(1, -(-total // part_bytes)))
    for part in range(count):
        first, end = (-(-i * model.n_pages // count) for i in (part, part + 1))
        starts, sizes, bits = np.zeros(end - first, np.int64), np.zeros(end - first, np.int64), bytearray()
        for row in model.pages.where(F.col("page").between(first, end - 1)).toLocalIterator():
            starts[row.page - first], sizes[row.page - first] = 8 * len(bits), 8 * len(row.bits)
            bits += row.bits
        yield FilterPart(first, model.n_pages, starts, sizes, np.frombuffer(bits, np.uint8)), part == count - 1


def _rare_words(tokens: Tokens, rare: np.ndarray) -> pa.Array:
    """For each text, its words outside the table of frequent ones and how often it has them."""
    text = np.repeat(np.arange(len(tokens.sizes)), tokens.sizes)
    chosen = rare[tokens.number]
    pairs, times = np.unique(text[chosen] * len(rare) + tokens.number[chosen], return_counts=True)
    text, number = np.divmod(pairs, len(rare))
    offsets = np.searchsorted(text, np.arange(len(tokens.sizes) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(tokens.hashes[number].view(np.int64)), pa.array(times)], names=["word", "times"]))


def language_model_scores(documents: DataFrame, model: LanguageModel, part_bytes: int = 2**28) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every document.

    Scores are log10 probabilities of the whole text. base_score takes each word
    alone, with one added to its exact count; score mixes in how often the word
    follows the one before it. A null text counts as empty; it has its end as
    only token. Every row is scored by itself, repeated ids included.
    """
    spark = documents.sparkSession
    least = max(1.0, model.n_tokens * FREQUENT)
    frequent = model.words.where(F.col("n") >= least).toArrow()
    order = np.argsort(frequent.column("word").to_numpy())
    frequent_words, frequent_counts = (spark.sparkContext.broadcast(frequent.column(name).to_numpy()[order]) for name in ("word", "n"))
    scale = model.n_tokens + model.n_words + 1

    def exact_counts(hashes: np.ndarray) -> np.ndarray:
        """Counts of frequent words; 0 for others."""
        known, wanted = frequent_words.value, hashes.view(np.int64)
        if not len(known):
            return np.zeros(len(wanted))
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        return np.where(known[at] == wanted, frequent_counts.value[at], 0).astype(float)

    def results(batch: pa.RecordBatch, tokens: Tokens, word_levels: np.ndarray, pair_levels: np.ndarray) -> pa.RecordBatch:
        exact = exact_counts(tokens.hashes)
        count = np.where(exact[tokens.number] > 0, exact[tokens.number], COUNTS[word_levels])
        alone, before = (count + 1) / scale, np.roll(count, 1)
        share = np.minimum(1, COUNTS[pair_levels] / np.maximum(before, 1))
        chance = np.where(before > 0, PAIR_WEIGHT * share + (1 - PAIR_WEIGHT) * alone, alone)
        starts = starts_of(tokens.sizes)
        known = np.add.reduceat((exact > 0)[tokens.number].astype(np.int64), starts)
        base = np.add.reduceat(np.log10(exact + 1)[tokens.number], starts) - tokens.sizes * np.log10(scale)
        columns = [batch.column(0), *map(pa.array, (tokens.sizes, known, base, np.add.reduceat(np.log10(chance), starts))), _rare_words(tokens, exact == 0)]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    rows = documents.select("doc_id", "text", F.lit(None).cast("binary").alias("levels"))
    for part, last in _filter_parts(model, part_bytes):
        held = spark.sparkContext.broadcast(part)

        def step(batch: pa.RecordBatch, held=held, last=last) -> pa.RecordBatch:
            tokens = Tokens(batch.column(1))
            levels = np.stack([held.value.levels(tokens.hashes)[tokens.number], held.value.levels(tokens.pairs())], axis=1)
            if batch.column(2).null_count == 0:
                levels = levels + np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, 2)
            if last:
                return results(batch, tokens, levels[:, 0], levels[:, 1])
            found = [part.tobytes() for part in np.split(levels, starts_of(tokens.sizes)[1:])]
            return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())], names=["doc_id", "text", "levels"])

        kind = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<struct<word: long, times: long>>" if last else "doc_id long, text string, levels binary"
        written = new_workdir(spark, "language-model")
        map_batches(rows, step, kind).withColumn("row", F.monotonically_increasing_id()).write.parquet(written)
        held.destroy()
        rows = spark.read.parquet(written)
    rare = rows.select("row", F.inline("rare")).join(model.words, "word", "left").groupBy("row")
    rare = rare.agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more"), F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("added"))
    zero = F.lit(0)
    return rows.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", zero)).alias("n_known"), (F.col("base_score") + F.coalesce("added", zero)).alias("base_score"), "score"
    )
