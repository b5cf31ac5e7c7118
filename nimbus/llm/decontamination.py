"""Benchmark questions in documents, also when their numbers and names changed.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of template words are joined by their hash between documents and
benchmark items; windows with few plain words are joined by their exact words,
and so are items shorter than a window. Windows that stand as far apart in the document as in the item
belong to one occurrence, give or take words put in or left out. A document
holds an item when most of the item's windows are found and, within an
occurrence, equal placeholder values of the item are equal values of the document.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.batches import map_batches, utf8

WINDOW_WORDS = 5
#: Units that may change along with a number.
UNITS = set("mm cm m km mg g kg t ml l s min h hours minutes days years $ € £ % usd eur dollars euros miles feet inches pounds".split())
NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*%?")
#: Kinds of words in the two lowest bits of their code; the third bit marks the end of a sentence.
LITERAL, NAME, SLOT, ENDS_SENTENCE = 0, 1, 2, 4
#: Bits of the filter that documents are checked against before the join; a fixed 2 MB.
FILTER_BITS = 21


class WordCodes(dict):
    """A 64-bit code for each word with its kind in the low bits; -1 for mere punctuation."""

    def __missing__(self, raw: bytes) -> int:
        if len(self) > 400_000:
            self.clear()
        word = raw.decode("utf-8", "replace")
        core = word.strip(".,;:!?\"'()[]{}|*#&%")
        if not core:
            code = -1
        else:
            kind = SLOT if NUMBER.fullmatch(core) or core.lower() in UNITS else NAME if core[0].isupper() and core[1:].islower() else LITERAL
            code = (xxhash.xxh64_intdigest(core.lower().encode()) >> 4 << 3) | kind | (ENDS_SENTENCE if word[-1] in ".!?:" else 0)
        self[raw] = code
        return code


def _hashes(words: np.ndarray, size: int, start: int = 0) -> np.ndarray:
    """Hashes of all runs of so many words."""
    count = max(0, len(words) - size + 1)
    hashes = np.full(count, start, np.uint64)
    for i in range(size):
        hashes = (hashes ^ words[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def text_windows(text: bytes, codes: WordCodes, wanted: np.ndarray | None = None, lengths: list[int] | None = None) -> tuple[np.ndarray, ...]:
    """Hashes of windows that pass the filter, their places, their placeholder values, and how many exact words they stand for.

    Windows with mostly plain words are templates and stand for no exact words.
    Those with a capitalised start of a sentence come in two forms, with that
    word as it is and as the placeholder of a name. The others are hashed word for word. Runs of fewer than five words are
    hashed in the given lengths, or without lengths only if they are the whole text.
    """
    words = np.array(list(map(codes.__getitem__, text.split())), np.int64)
    words = words[words >= 0]
    kind, value = words & 3, (words >> 3).astype(np.uint64)
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros((0, WINDOW_WORDS), np.int64), np.zeros(0, np.int64))]

    def add(hashes: np.ndarray, places: np.ndarray, values: np.ndarray | None, exact: int) -> None:
        if wanted is not None:
            near = wanted[hashes >> np.uint64(64 - FILTER_BITS)]
            hashes, places = hashes[near], places[near]
        if exact and exact < WINDOW_WORDS:
            hashes, first = np.unique(hashes, return_index=True)
            places = places[first]
        found.append((hashes, places, np.zeros((len(places), WINDOW_WORDS), np.int64) if values is None else values[places], np.full(len(places), exact)))

    for size in ([len(words)] if 0 < len(words) < WINDOW_WORDS else []) if lengths is None else lengths:
        hashes = _hashes(value, size, size)
        add(hashes, np.arange(len(hashes)), None, size)
    if len(words) >= WINDOW_WORDS:
        windows = lambda column: np.lib.stride_tricks.sliding_window_view(column, WINDOW_WORDS)
        starts = np.append(True, words[:-1] & ENDS_SENTENCE > 0)
        known = np.zeros(0, np.uint64)
        # a capitalised word that begins a sentence may be a plain word or a name
        for slot in ((kind == SLOT) | ((kind == NAME) & ~starts), kind != LITERAL):
            hashes = _hashes(np.where(slot, kind.astype(np.uint64), value), WINDOW_WORDS)
            fits = _counts(slot) <= WINDOW_WORDS // 2
            if len(known):
                fits &= hashes != known
            places, known = np.flatnonzero(fits), hashes
            add(hashes[places], places, windows(np.where(slot, value.astype(np.int64), 0)), 0)
        # names count here wherever they stand, as a copy may begin in the middle of a sentence
        places = np.flatnonzero(_counts(kind != LITERAL) > WINDOW_WORDS // 2)
        if len(places):
            add(_hashes(value, WINDOW_WORDS, WINDOW_WORDS)[places], places, None, WINDOW_WORDS)
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _counts(marks: np.ndarray) -> np.ndarray:
    """How many marks each window has."""
    total = np.append(0, np.cumsum(marks))
    return total[WINDOW_WORDS:] - total[:-WINDOW_WORDS]


def _windows(table: DataFrame, key: str, wanted: np.ndarray | None = None, lengths: list[int] | None = None) -> DataFrame:
    """Rows (key, window, place, slots, exact) of all windows that pass the filter."""
    sent = table.sparkSession.sparkContext.broadcast(wanted)
    codes = WordCodes()

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [text_windows(text, codes, sent.value, lengths) for text in utf8(batch.column(1))]
        hashes, places, slots, exact = map(np.concatenate, zip(*found, strict=True))
        ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(part[0]) for part in found])))
        slots = pa.ListArray.from_arrays(pa.array(np.arange(len(slots) + 1) * WINDOW_WORDS, pa.int32()), pa.array(slots.ravel()))
        return pa.RecordBatch.from_arrays([ids, pa.array(hashes.view(np.int64)), pa.array(places), slots, pa.array(exact)], names=[key, "window", "place", "slots", "exact"])

    return map_batches(table.select(F.col(key).cast("long"), "text"), step, f"{key} long, window long, place long, slots array<long>, exact long", codes.clear)


def _agreeing(own: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Which windows give each value of the item the value that it has most often."""
    rows, columns = np.nonzero(item)
    pairs, pair, uses = np.unique(np.stack([item[rows, columns], own[rows, columns]], axis=1), axis=0, return_inverse=True, return_counts=True)
    order = np.lexsort((uses, pairs[:, 0]))
    usual = np.zeros(len(pairs), bool)
    usual[order[np.append(pairs[order[1:], 0] != pairs[order[:-1], 0], True)[: len(order)]]] = True
    agree = np.ones(len(item), bool)
    agree[rows[~usual[pair.ravel()]]] = False
    return agree


def holds_version(at: np.ndarray, place: np.ndarray, own: np.ndarray, item: np.ndarray, least: float) -> bool:
    """Whether at least so many places of an item are found with one value for each of its values.

    at and place are where a window stands in the document and in the item, own
    and item its values there. The whole document is tried first, then the
    surroundings of each offset, where every place counts by its nearest window.
    """
    enough = lambda kept: len(np.unique(place[kept][_agreeing(own[kept], item[kept])])) >= least
    if enough(np.arange(len(at))):
        return True
    order = np.argsort(at - place, kind="stable")
    at, place, own, item = at[order], place[order], own[order], item[order]
    offset = at - place
    reach = (int(place.max()) + WINDOW_WORDS) // 2
    bases, uses = np.unique(offset, return_counts=True)
    for base in bases[np.argsort(-uses, kind="stable")]:
        near = np.arange(*np.searchsorted(offset, [base - reach, base + reach + 1]))
        if len(near) < least:
            continue
        away = np.abs(offset[near] - base)
        nearest = np.full(int(place.max()) + 1, reach + 1)
        np.minimum.at(nearest, place[near], away)
        if enough(near[away == nearest[place[near]]]):
            return True
    return False


def _with_versions(found: DataFrame, least_share: float) -> DataFrame:
    """The rows without hits, and those whose hits make up a version of the item."""

    def holds(hits: pa.ListScalar, templates: int) -> bool:
        if not hits.is_valid:
            return True
        numbers = lambda name: hits.values.field(name).to_numpy()
        values = lambda name: hits.values.field(name).flatten().to_numpy().reshape(-1, WINDOW_WORDS)
        return holds_version(numbers("at"), numbers("place"), values("slots"), values("item_slots"), least_share * templates)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept = [holds(hits, templates) for hits, templates in zip(batch["hits"], batch["templates"].to_pylist(), strict=True)]
        return batch.select(["doc_id", "item_id", "share", "changed"]).filter(pa.array(kept, pa.bool_()))

    return map_batches(found, step, "doc_id long, item_id long, share double, changed boolean")


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, least_share: float = 0.8) -> DataFrame:
    """doc_id, item_id, share and changed for every benchmark item that a document holds.

    share is the part of the item's windows that the document has; changed
    tells that so many windows only agree with other numbers, names or units.
    Windows that are mostly numbers, names and units, and items of fewer than
    five words, only count word for word. Texts without words hold nothing and
    are held by nothing.
    """
    items = _windows(benchmark.where("item_id is not null"), "item_id").dropDuplicates(["item_id", "window", "place"])
    filled = items.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).alias("bit"), "exact").distinct().collect()
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[[row.bit for row in filled]] = True
    lengths = sorted({row.exact for row in filled if 0 < row.exact < WINDOW_WORDS})
    template = F.when(F.col("exact") == 0, F.col("place"))
    sizes = items.groupBy("item_id").agg(F.countDistinct("place").alias("windows"), F.countDistinct(template).alias("templates"))
    items = items.withColumnRenamed("slots", "item_slots")
    hit = F.struct("at", "place", "slots", "item_slots", "exact")
    found = _windows(documents, "doc_id", wanted, lengths).withColumnRenamed("place", "at").drop("exact").join(items, "window").groupBy("doc_id", "item_id").agg(F.collect_list(hit).alias("hits"))
    places = lambda hits: F.size(F.array_distinct(F.transform(hits, lambda one: one["place"])))
    templates = F.filter("hits", lambda one: one["exact"] == 0)
    copied = places(F.filter("hits", lambda one: one["slots"] == one["item_slots"])) / F.col("windows")
    found = found.join(sizes, "item_id").withColumn("copied", copied).withColumn("share", F.greatest("copied", places(templates) / F.greatest("templates", F.lit(1))))
    found = found.where(F.col("share") >= least_share).withColumn("changed", F.col("copied") < least_share)
    return _with_versions(found.select("doc_id", "item_id", "share", "changed", "templates", F.when(F.col("changed"), templates).alias("hits")), least_share)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, least_share: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = find_benchmark_items(documents, benchmark, least_share).select(F.col("doc_id").alias("contaminated_id")).distinct()
    return documents.join(found, documents["doc_id"] == found["contaminated_id"], "left_anti")
