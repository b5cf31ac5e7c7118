"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each bit of the 64-bit hashes of a document's
word shingles: set where over half of the hashes have it set. Documents whose
fingerprints differ in few bits are linked.

Links are searched among distinct fingerprints only, so a group of copies
costs as much as one document. Fingerprints that could be close are brought
together by bands: with at most ``max_bits`` differing bits among
``max_bits + 3`` bands, three bands are equal in some combination. Within such
a group a pivot table, the distances of each fingerprint to fixed reference
fingerprints, discards pairs: two fingerprints differ in at least as many bits
as their distances to any one reference do. Only surviving pairs are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.batches import group_starts, map_batches, starts_of, utf8, whole_groups
from nimbus.llm.components import connected_components
from nimbus.sources.workspace import shared_dir

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
HASH_SEED = 42
#: Reference fingerprints: fixed and spread over the whole space.
PIVOTS = np.array([xxhash.xxh64_intdigest(bytes([i]), HASH_SEED) for i in range(16)], dtype=np.uint64)


def shingle_hashes(text: bytes, shingle_words: int) -> list[int]:
    """XXH64 of every run of so many words of a text, words joined by one blank."""
    words = text.translate(LOWER).split()
    if not words:
        return []
    if len(words) <= shingle_words:
        return [xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)]
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = starts_of(lengths)
    first, last = starts[: 1 - shingle_words or None], (starts + lengths - 1)[shingle_words - 1 :]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], HASH_SEED) for a, b in zip(first.tolist(), last.tolist(), strict=True)]


def majority_bits(hashes: list[int]) -> int:
    """The bits that are set in over half of the hashes; zero without hashes."""
    if not hashes:
        return 0
    octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(octets), 255):  # counts of up to 255 rows fit into a byte
        votes += np.unpackbits(octets[start : start + 255], axis=1, bitorder="little").sum(axis=0, dtype=np.uint8)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit number) of every document.

    Null and empty texts have fingerprint zero.
    """

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([majority_bits(shingle_hashes(text, shingle_words)) for text in utf8(batch.column(1))], dtype=np.uint64)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return map_batches(documents.select("doc_id", "text"), step, "doc_id long, fingerprint long")


def band_keys(fingerprint, max_bits: int):
    """One key for each choice of three bands; close fingerprints share one at least."""
    bands = max_bits + 3
    edges = [round(64 * i / bands) for i in range(bands + 1)]
    masks = [sum(1 << bit for bit in range(low, high)) for low, high in zip(edges, edges[1:], strict=False)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    chosen = [signed(reduce(int.__or__, group)) for group in combinations(masks, 3)]
    return F.array(*(F.struct(F.lit(i).alias("choice"), fingerprint.bitwiseAND(F.lit(mask)).alias("bits")) for i, mask in enumerate(chosen)))


def _links_in_group(prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is close in one group, without those that add nothing."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    prints, nodes, table = prints[order], nodes[order], table[order]
    until = np.searchsorted(table[:, 0], table[:, 0] + max_bits, side="right")
    part = np.arange(len(prints))
    for i in range(len(prints) - 1):
        near = np.arange(i + 1, until[i])
        near = near[part[near] != part[i]]
        near = near[np.abs(table[near] - table[i]).max(axis=1, initial=0) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[i]) <= max_bits]
        for j in near:
            if part[j] != part[i]:
                part[part == part[j]] = part[i]
                yield int(nodes[i]), int(nodes[j])


def _links(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within the groups of rows sorted by (choice, bits)."""
    for rows in whole_groups(batches, ["choice", "bits"]):
        starts = group_starts([rows.column("choice").to_numpy(), rows.column("bits").to_numpy()])
        ends = np.append(starts[1:], rows.num_rows)
        prints, nodes = rows.column("fingerprint").to_numpy().view(np.uint64), rows.column("node").to_numpy()
        shared = ends - starts > 1
        links = [link for a, b in zip(starts[shared], ends[shared], strict=True) for link in _links_in_group(prints[a:b], nodes[a:b], max_bits)]
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links, strict=True)], names=["a", "b"])


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint as 16 hex digits, component_id.

    component_id is the smallest doc_id that can be reached over links between
    documents whose fingerprints differ in max_bits bits or fewer. Rows with a
    null doc_id get the smallest id of the others with their fingerprint, or
    null. Repeated rows stay repeated.
    """
    shared_dir(documents.sparkSession)
    prints = fingerprints(documents, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    keyed = distinct.where("node is not null").select("fingerprint", "node", F.explode(band_keys(F.col("fingerprint"), max_bits)).alias("key"))
    keyed = keyed.select("key.choice", "key.bits", "fingerprint", "node").repartition("choice", "bits").sortWithinPartitions("choice", "bits")
    links = keyed.mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long")
    groups = distinct.join(connected_components(links), "node", "left")
    groups = groups.select("fingerprint", F.coalesce("component_id", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without those that nearly repeat one with a smaller doc_id.

    All columns stay as they are. Of rows that repeat a doc_id all stay or go
    together; rows with a null doc_id stay.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_bits)
    repeats = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("repeated_doc_id")).distinct()
    return documents.join(repeats, documents["doc_id"] == repeats["repeated_doc_id"], "left_anti")
