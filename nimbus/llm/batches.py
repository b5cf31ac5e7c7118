"""Small helpers to run numpy code over the Arrow batches of a DataFrame."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of text that one step works on, so that temporary arrays stay small.
SLICE_BYTES = 4_000_000


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str, forget: Callable[[], None] | None = None) -> DataFrame:
    """Apply a function to every Arrow batch; None stands for no rows.

    At the end of each task, forget lets go of what the function remembers.
    """

    def results(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                out = function(part)
                if out is not None and out.num_rows:
                    yield out

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from results(batches)  # the last batch goes with that generator, before memory is given back
        finally:
            if forget is not None:
                forget()
            give_back_memory()

    return df.mapInArrow(run, schema)


def give_back_memory() -> None:
    """Return freed memory to the system, as Spark keeps idle Python workers for later stages."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about SLICE_BYTES; one row is never cut."""
    if batch.num_rows == 0:
        return
    rows = max(1, int(batch.num_rows * SLICE_BYTES / max(1, batch.nbytes)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; a null text counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter unsigned 64-bit values so that all of their bits depend on each other."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Where each part begins when parts of these lengths stand one after another."""
    return np.cumsum(lengths) - lengths


def group_starts(keys: list[np.ndarray]) -> np.ndarray:
    """Positions where a new group begins in rows sorted by the keys."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Regroup batches of rows sorted by integer keys so that no group is cut in two."""
    parts: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        last = int(group_starts([batch.column(name).to_numpy() for name in keys])[-1])
        goes_on = parts and all(parts[-1].column(name)[-1] == batch.column(name)[0] for name in keys)
        if last or not goes_on:
            head = parts + [batch.slice(0, last)] if last else parts
            if head:
                yield pa.concat_batches(head)
            parts = []
        parts.append(batch.slice(last))
    if parts:
        yield pa.concat_batches(parts)
