"""Removal of passages that an earlier document already has, byte by byte.

A byte goes if it lies in a run of 50 bytes that also starts in a document
with a smaller id. Documents travel in parcels of a few megabytes. Equal runs
hold the same grams, so the lowest gram hash of a run, its key, tells which
range of keys decides it, and every range fits in a task:

1. Each parcel sends the keys of its runs, by grams of 32 bytes, and learns
   which of them occur again anywhere. Only runs with such keys can repeat.
2. Neighbouring runs of those that share a key by grams of 16 bytes travel
   together as one stretch of text. Each range of keys sorts all of its runs
   into a suffix array, where equal runs stand side by side, byte for byte, and
   tells the parcels which spans an earlier document has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.batches import give_back_memory, group_starts, map_batches, starts_of, utf8

RUN, GRAM, LONG_GRAM = 50, 16, 32
#: Bytes of text for each range of keys, so that a range fits in a task at any data size.
RANGE_BYTES = 8_000_000
#: Runs that are sorted by all of their bytes at once.
SORTED_RUNS = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def _join(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of strings from the hashes of two parts that cover them."""
    mixed = (first * MIX ^ second) * MIX
    return mixed ^ (mixed >> np.uint64(32))


def _grams(flat: bytes) -> np.ndarray:
    words = np.ndarray(len(flat) - 7, "<u8", flat, 0, (1,)).astype(np.uint64)
    return _join(words[:-8], words[8:])


def _runs(grams: np.ndarray) -> np.ndarray:
    halves = _join(grams[:-GRAM], grams[GRAM:])
    return _join(halves[: 2 * GRAM - RUN], halves[RUN - 2 * GRAM :])


def _keys(grams: np.ndarray, size: int) -> np.ndarray:
    """The lowest hash of the grams of this size in every run, spread evenly over all 64-bit numbers."""
    done, width = 1, RUN - size + 1
    while done < width:
        step = min(done, width - done)
        grams = np.minimum(grams[:-step], grams[step:])
        done += step
    return grams * MIX


def _places(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run of texts that stand one after another: the text's number, and the place in the whole."""
    counts = np.maximum(lengths - RUN + 1, 0)
    shift = np.repeat(starts_of(lengths) - starts_of(counts), counts)
    return np.repeat(np.arange(len(lengths)), counts), np.arange(len(shift)) + shift


def _by_range(keys: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ranges that the keys fall in, the order of the keys by range, and the bounds of each range in it."""
    number = ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.min_scalar_type(ranges))
    order = np.argsort(number, kind="stable")
    begin = group_starts([number[order]])
    return number[order[begin]].astype(np.int32), order, np.append(begin, len(order))


def _parcels(documents: DataFrame) -> DataFrame:
    """Documents in parcels of a few megabytes: their ids, lengths in bytes and packed texts."""

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = utf8(batch.column(1))
        columns = [[batch.column(0).to_pylist()], [[len(text) for text in texts]], [zstandard.compress(b"".join(texts))]]
        types = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_ids", "lengths", "packed"])

    packed = map_batches(documents.select("doc_id", "text"), pack, "doc_ids array<long>, lengths array<long>, packed binary")
    return packed.withColumn("parcel", F.monotonically_increasing_id()).repartition("parcel")


class _Parcel:
    """The texts of a parcel one after another, and the runs of those that have an id."""

    def __init__(self, row: dict) -> None:
        self.flat = zstandard.decompress(row["packed"])
        known = np.array([doc_id is not None for doc_id in row["doc_ids"]], bool)
        self.doc_id = np.array([doc_id or 0 for doc_id in row["doc_ids"]], np.int64)
        self.text, self.at = _places(np.array(row["lengths"], np.int64))
        if not known.all():
            self.text, self.at = (column[known[self.text]] for column in (self.text, self.at))
        self.grams = _grams(self.flat) if len(self.at) else np.zeros(0, np.uint64)

    def long_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """The keys by long grams of neighbouring runs that share one, and where these runs begin."""
        step = LONG_GRAM - GRAM
        keys = _keys(_join(self.grams[:-step], self.grams[step:]), LONG_GRAM)[self.at]
        begin = group_starts([self.text, keys])
        return keys[begin], begin


def _each(parcels: DataFrame, function: Callable[[dict], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply a function to every parcel; None stands for no rows."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        found = [part for part in map(function, batch.to_pylist()) if part is not None]
        return pa.concat_batches(found) if found else None

    return map_batches(parcels, step, schema)


def _repeated_keys(parcels: DataFrame, ranges: int) -> DataFrame:
    """For each parcel and range of keys a bit for each of its keys: whether it occurs again anywhere."""

    def send(row: dict) -> pa.RecordBatch | None:
        parcel = _Parcel(row)
        if not len(parcel.at):
            return None
        keys, _ = parcel.long_keys()
        number, order, bounds = _by_range(keys, ranges)
        keys = keys[order].astype("<u4")  # the range tells the upper half well enough
        parts = [keys[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(number), pa.array([row["parcel"]] * len(parts)), pa.array(parts, pa.binary())], names=["range", "parcel", "keys"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        keys = np.frombuffer(b"".join(row["keys"] for row in rows), "<u4")
        order = np.argsort(keys)
        same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
        again = np.zeros(len(keys), bool)
        again[order[same]] = again[order[same + 1]] = True
        ends = np.cumsum([len(row["keys"]) // 4 for row in rows], dtype=np.int64)
        parts = [np.packbits(part).tobytes() for part in np.split(again, ends[:-1])] if rows else []
        yield pa.RecordBatch.from_pydict({
            "range": pa.array([row["range"] for row in rows], pa.int32()), "parcel": pa.array([row["parcel"] for row in rows], pa.int64()), "again": pa.array(parts, pa.binary()),
        })
        give_back_memory()

    keys = _each(parcels, send, "range int, parcel long, keys binary").repartitionById(ranges, "range")
    found = keys.mapInArrow(compare, "range int, parcel long, again binary")
    return found.groupBy("parcel").agg(F.sort_array(F.collect_list(F.struct("range", "again"))).alias("found"))


def _stretches(parcels: DataFrame, ranges: int) -> DataFrame:
    """Stretches of text that may repeat, packed by parcel and range of keys.

    Of equal stretches within a parcel only the earliest document's is still
    open. The spans of the others are settled and go along as a row without stretches.
    """

    def send(row: dict) -> pa.RecordBatch | None:
        parcel = _Parcel(row)
        if not len(parcel.at):
            return None
        keys, begin = parcel.long_keys()
        _, order, bounds = _by_range(keys, ranges)
        again = np.zeros(len(keys), bool)
        sizes = np.diff(bounds)
        again[order] = np.concatenate([np.unpackbits(np.frombuffer(part["again"], np.uint8), count=size) for part, size in zip(row["found"], sizes, strict=True)])
        wanted = np.flatnonzero(np.repeat(again, np.diff(np.append(begin, len(parcel.at)))))
        if not len(wanted):
            return None
        text, at = parcel.text[wanted], parcel.at[wanted]
        keys = _keys(parcel.grams, GRAM)[at]
        begin = group_starts([text, keys, at - np.arange(len(at))])
        size, content = np.diff(np.append(begin, len(at))) + RUN - 1, np.add.reduceat(_runs(parcel.grams)[at], begin)
        keys, at, doc_id = keys[begin], at[begin], parcel.doc_id[text[begin]]
        order = np.argsort(content)
        same = group_starts([content[order]])
        first = np.empty(len(at), np.int64)
        first[order] = np.repeat(np.minimum.reduceat(doc_id[order], same), np.diff(np.append(same, len(at))))
        settled = doc_id > first
        _, spans = _spans(np.zeros(np.count_nonzero(settled)), at[settled], at[settled] + size[settled])
        keys, at, size, doc_id = (column[~settled] for column in (keys, at, size, doc_id))
        number, order, bounds = _by_range(keys, ranges)
        at, size, doc_id = at[order], size[order], doc_id[order]
        ends = np.append(0, np.cumsum(size))
        letters = np.frombuffer(parcel.flat, np.uint8)[np.arange(ends[-1]) + np.repeat(at - ends[:-1], size)]
        parts = [
            zstandard.compress(b"".join([doc_id[a:b].tobytes(), at[a:b].astype("<i4").tobytes(), size[a:b].astype("<i4").tobytes(), letters[ends[a] : ends[b]].tobytes()]))
            for a, b in zip(bounds[:-1], bounds[1:], strict=True)
        ]
        columns = [np.append(number, number[:1]), [row["parcel"]] * (len(parts) + 1), np.append(np.diff(bounds), 0), [*parts, spans.tobytes()]]
        types = [pa.int32(), pa.int64(), pa.int32(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["range", "parcel", "stretches", "packed"])

    found = parcels.join(_repeated_keys(parcels, ranges).hint("shuffle_hash"), "parcel", "left")
    return _each(found, send, "range int, parcel long, stretches int, packed binary").repartitionById(ranges, "range")


def _spans(source: np.ndarray, first: np.ndarray, until: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of what the spans of each source cover, from spans in order, and the source of each."""
    begins = np.ones(len(first), bool)
    begins[1:] = (source[1:] != source[:-1]) | (first[1:] > until[:-1])
    begin = np.flatnonzero(begins)
    last = np.append(begin[1:], len(first))[: len(begin)] - 1
    return source[begin], np.stack([first[begin], until[last]], axis=1).astype("<i4")


def _first_owners(flat: bytes, at: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """The smallest doc_id that has the run at each place, by a suffix array of these places.

    Sorted by their first 8 bytes, then piece by piece by all 50.
    """
    first = np.empty(len(at), np.int64)
    heads = np.ndarray(len(flat) - 7, ">u8", flat, 0, (1,))[at].astype(np.uint64)
    suffixes = np.argsort(heads)
    heads = heads[suffixes]
    begin = group_starts([heads])
    cuts = np.unique(begin[np.minimum(np.searchsorted(begin, np.arange(0, len(at), SORTED_RUNS)), len(begin) - 1)])
    runs = np.ndarray(len(flat) - RUN + 1, f"S{RUN}", flat, 0, (1,))
    for piece in np.split(suffixes, cuts[1:]):
        text = runs[at[piece]]
        order = np.argsort(text, kind="stable")
        piece, text = piece[order], text[order]
        begin = group_starts([text])
        first[piece] = np.repeat(np.minimum.reduceat(doc_id[piece], begin), np.diff(np.append(begin, len(piece))))
    return first


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of runs that an earlier document has, from all stretches of a range of keys."""
    parcels, spans, origin, columns = [], [], [], []
    for batch in batches:
        for row in batch.to_pylist():
            count, packed = row["stretches"], row["packed"]
            if count:
                data = zstandard.decompress(packed)
                columns.append((np.frombuffer(data, "<i8", count), np.frombuffer(data, "<i4", count, 8 * count), np.frombuffer(data, "<i4", count, 12 * count), data[16 * count :]))
                origin.append(row["parcel"])
            elif packed:
                parcels.append(row["parcel"])
                spans.append(packed)
    if columns:
        doc_id, start, size = (np.concatenate(column).astype(np.int64) for column in list(zip(*columns, strict=True))[:3])
        source = np.repeat(np.arange(len(columns)), [len(column[0]) for column in columns])
        flat = b"".join(column[3] for column in columns)
        columns.clear()
        stretch, at = _places(size)
        doc_id = doc_id[stretch]
        repeated = doc_id > _first_owners(flat, at, doc_id)
        stretch, at = stretch[repeated], at[repeated]
        start = at + (start - starts_of(size))[stretch]
        source, found = _spans(source[stretch], start, start + RUN)
        cuts = group_starts([source])
        parcels += [origin[i] for i in source[cuts]]
        spans += [part.tobytes() for part in np.split(found, cuts[1:])] if len(cuts) else []
    yield pa.RecordBatch.from_arrays([pa.array(parcels, pa.int64()), pa.array(spans, pa.binary())], names=["parcel", "spans"])
    give_back_memory()


def _without(row: dict) -> pa.RecordBatch:
    """What is left of each document of a parcel without the spans, the bytes removed and the runs they form."""
    flat = np.frombuffer(zstandard.decompress(row["packed"]), np.uint8)
    lengths = np.array(row["lengths"], np.int64)
    first, until = np.frombuffer(b"".join(row["spans"] or []), "<i4").reshape(-1, 2).T
    change = np.bincount(first, minlength=len(flat) + 1) - np.bincount(until, minlength=len(flat) + 1)
    removed = np.cumsum(change[:-1]) > 0
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    starts = starts_of(lengths)
    full = starts[lengths > 0]
    begins[full] = removed[full]
    n_removed, n_spans = (np.diff(np.append(0, np.cumsum(marks))[np.append(starts, len(flat))]) for marks in (removed, begins))
    left, ends = flat[~removed].tobytes(), np.cumsum(lengths - n_removed)
    kept = [left[end - size : end] for end, size in zip(ends.tolist(), (lengths - n_removed).tolist(), strict=True)]
    columns = [row["doc_ids"], lengths, n_removed, n_spans, [hashlib.sha256(text).hexdigest() for text in kept], kept]
    types = [*[pa.int64()] * 4, pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the remaining bytes).

    Texts count as UTF-8, null as empty. Matches never cross documents. Rows
    with a null doc_id keep all their bytes and take nothing from others. Rows
    that repeat a doc_id are each judged by their own text and take nothing
    from each other.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES)
    parcels = _parcels(documents)
    spans = _stretches(parcels, ranges).mapInArrow(_search, "parcel long, spans binary")
    spans = spans.groupBy("parcel").agg(F.collect_list("spans").alias("spans"))
    joined = parcels.join(spans.hint("shuffle_hash"), "parcel", "left")
    return _each(joined, _without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
