"""Periodic runs: stretches of a text whose words repeat with a fixed period, such as looping generated text.

A run is a stretch with smallest period q that is at least two periods long and
that no neighbouring word extends. Runs with small periods are found by
comparing the words with themselves, shifted. For larger ones, each dyadic scale
has a synchronising set: positions whose choice depends only on the words right
after them, so two equal stretches choose equal places. Chosen places with equal
words ahead propose a period, and comparing words settles where the run begins
and ends. Highly periodic stretches choose no places; there, two touching runs
of one smaller period propose the larger ones. No run is missed or found by a
hash alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nimbus.llm.batches import map_batches, mix, starts_of, utf8

#: Length of the words compared at the first scale; 3 * FIRST_SCALE - 2 is the largest period found by shifting.
FIRST_SCALE = 8
#: Stands for "no place can be chosen here".
NEVER = np.uint64(2**64 - 1)

Run = tuple[int, int, int]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of the width values that begin at each place."""
    size = -(-len(values) // width) * width
    blocks = np.full(size, NEVER)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = max(0, len(values) - width + 1)
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def _matches(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from a and b on (step 1) or before them (step -1) are the same."""
    count, size = 0, 64
    while True:
        size = min(size, len(words) - b if step > 0 else a)
        if size <= 0:
            return count
        one, two = (words[a : a + size], words[b : b + size]) if step > 0 else (words[a - size : a][::-1], words[b - size : b][::-1])
        differ = one != two
        first = int(differ.argmax())
        if differ[first]:
            return count + first
        count, a, b, size = count + size, a + step * size, b + step * size, 2 * size


def _run_at(words: np.ndarray, place: int, period: int) -> Run:
    """The longest stretch around a place that repeats after the period."""
    return place - _matches(words, place, place + period, -1), place + period + _matches(words, place, place + period, 1), period


def _small_periods(words: np.ndarray, largest: int) -> Iterator[Run]:
    for period in range(1, min(largest, len(words) // 2) + 1):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[period:] == words[:-period]
        edges = np.flatnonzero(np.diff(same))
        starts, ends = edges[::2], edges[1::2] + period
        long = ends - starts >= max(2 * period, FIRST_SCALE)
        yield from ((int(a), int(b), period) for a, b in zip(starts[long], ends[long], strict=True))


def _chosen_places(prints: np.ndarray, runs: dict[tuple[int, int], int], scale: int) -> np.ndarray:
    """The synchronising set: places whose own or last following print is the lowest of their window."""
    usable = prints.copy()
    for (start, end), period in runs.items():
        if 3 * period <= scale <= end - start:
            usable[start : end - scale + 1] = NEVER
    lowest = _lowest(usable, scale + 1)
    own, last = usable[: len(lowest)], usable[scale : scale + len(lowest)]
    whole = len(prints) - 2 * scale + 1
    return np.flatnonzero(((lowest != NEVER) & ((own == lowest) | (last == lowest)))[:whole])


def _equal_contexts(places: np.ndarray, context: np.ndarray, least: int, below: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and distances to later places with the same words ahead, for distances in a range."""
    order = np.lexsort((places, context))
    places, context = places[order], context[order]
    step = 1
    while len(places) > step:
        gaps = places[step:] - places[:-step]
        near = (context[step:] == context[:-step]) & (gaps < below)
        if not near.any():
            return
        fits = near & (gaps >= least)
        yield places[:-step][fits], gaps[fits]
        step += 1


def _place_of(part: np.ndarray, words: np.ndarray) -> int | None:
    """Where the part first stands in the words."""
    raw, within = part.tobytes(), words.tobytes()
    at = within.find(raw)
    while at % words.itemsize and at >= 0:
        at = within.find(raw, at + 1)
    return at // words.itemsize if at >= 0 else None


def _touching_runs(words: np.ndarray, runs: dict[tuple[int, int], int], scale: int) -> Iterator[tuple[int, int]]:
    """Places and periods proposed by two touching runs of one much smaller period."""
    least, below = 3 * scale - 1, 6 * scale - 1
    steady = sorted((period, start, end) for (start, end), period in runs.items() if 3 * period <= scale and end - start >= least)
    for (period, start, end), (next_period, next_start, _) in zip(steady, steady[1:], strict=False):
        if period != next_period or next_start > end:
            continue
        first = end - 2 * period + 1
        place = _place_of(words[next_start : next_start + period], words[first:end])
        if place is not None:
            shift = next_start - first - place
            for larger in range(least + (shift - least) % period, below, period):
                yield max(start, next_start - larger), larger


def _find(words: np.ndarray, sizes: np.ndarray) -> list[Run]:
    """All runs of texts that stand one after another, longest text first, each closed by a word of its own."""
    runs: dict[tuple[int, int], int] = {}

    def add(run: Run) -> None:
        start, end, period = run
        if end - start >= 2 * period:
            runs[start, end] = min(period, runs.get((start, end), period))

    for run in _small_periods(words, 3 * FIRST_SCALE - 2):
        add(run)
    scale, prints = 1, mix(words.astype(np.uint64) + np.uint64(1))
    ends = np.cumsum(sizes)
    while True:
        long = int(np.searchsorted(-sizes, -(6 * scale - 2), side="right"))
        if not long:
            return [(start, end, period) for (start, end), period in runs.items()]
        words, prints = words[: ends[long - 1]], prints[: ends[long - 1]]
        double = np.zeros_like(prints)
        double[:-scale] = mix(prints[:-scale] + mix(~prints[scale:]))
        if scale >= FIRST_SCALE:
            places = _chosen_places(prints, runs, scale)
            for place, period in list(_touching_runs(words, runs, scale)):
                add(_run_at(words, place, period))
            for found, gaps in _equal_contexts(places, double[places], 3 * scale - 1, 6 * scale - 1):
                order = np.lexsort((found, gaps))
                found, gaps = found[order], gaps[order]
                at = 0
                while at < len(found):
                    period = int(gaps[at])
                    run = _run_at(words, int(found[at]), period)
                    add(run)
                    same = int(np.searchsorted(gaps, period, side="right"))
                    at += max(1, int(np.searchsorted(found[at:same], run[1] - period)))
        scale, prints = 2 * scale, double


def find_runs(texts: list[list[bytes]], least_words: int = 12) -> list[list[Run]]:
    """(start, length, period) of the runs of every text, given as lists of words, by start and period."""
    number: dict[bytes, int] = defaultdict(lambda: len(number))
    order = np.argsort([-len(words) for words in texts], kind="stable")
    sizes = np.array([len(texts[i]) + 1 for i in order])
    parts = []
    for closing, i in enumerate(order):
        parts += [np.fromiter(map(number.__getitem__, texts[i]), np.int32, len(texts[i])), np.array([-1 - closing], np.int32)]
    found: list[list[Run]] = [[] for _ in texts]
    if parts:
        starts = starts_of(sizes)
        for start, end, period in sorted(_find(np.concatenate(parts), sizes), key=lambda run: (run[0], run[2])):
            if end - start >= least_words:
                text = int(np.searchsorted(starts, start, side="right")) - 1
                found[order[text]].append((start - int(starts[text]), end - start, period))
    return found


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by spaces, keeping only the first period of every run."""
    if runs:
        dropped = np.zeros(len(words) + 1, np.int32)
        for start, length, period in runs:
            dropped[start + period] += 1
            dropped[start + length] -= 1
        words = [word for word, gone in zip(words, np.cumsum(dropped)[:-1], strict=True) if not gone]
    return b" ".join(words)


def periodic_runs(documents: DataFrame, least_words: int = 12) -> DataFrame:
    """doc_id, runs (start, length and period in words, from word 0) and the text with each run cut to its first period.

    Words are what ASCII white space separates; a null text counts as empty.
    Every row is judged by itself, repeated ids included, and other columns are ignored.
    """

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text.split() for text in utf8(batch.column(1))]
        runs = find_runs(texts, least_words)
        rows = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in found] for found in runs]
        kept = pa.array([collapse(words, found) for words, found in zip(texts, runs, strict=True)], pa.binary())
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind), kept.cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    return map_batches(documents.select("doc_id", "text"), step, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
