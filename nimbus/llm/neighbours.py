"""Near-duplicate embeddings by sorted projection passes.

Each pass orders the vectors of a label by a string of random hyperplane bits
and compares every vector with the next few in that order. Links found in any
pass are joined into components. Links are then counted exactly within the
components, block by block, so no window limits the counts and no pair is
ever written out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.batches import group_starts
from nimbus.llm.components import connected_components
from nimbus.sources.workspace import shared_dir

PASSES, HASH_BITS, WINDOW = 16, 62, 48
#: Vectors of a component that are compared with others at a time.
BLOCK_ROWS = 2_048


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors that can have links, scaled to length one."""
    vector = F.col("embedding").cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    chosen = vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(fine, F.lit(False))).select("vec_id", "label", vector.alias("vector"))
    return chosen.withColumn("norm", norm).where("norm > 0").select("vec_id", "label", F.size("vector").alias("size"), F.transform("vector", lambda x: x / F.col("norm")).alias("vector"))


def _passes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows == 0:
            continue
        for size in np.unique(sizes := batch.column("size").to_numpy()):
            rows = batch.filter(pa.array(sizes == size))
            directions = np.random.default_rng(int(size)).standard_normal((int(size), PASSES * HASH_BITS))
            bits = (_matrix(rows.column("vector")) @ directions > 0).reshape(-1, PASSES, HASH_BITS)
            order = bits @ (1 << np.arange(HASH_BITS - 1, -1, -1))
            for number in range(PASSES):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(order), number, np.int32)), pa.array(order[:, number]), *rows.columns], names=["pass", "place", *rows.schema.names])


def _compare_neighbours(batches: Iterable[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links between rows at most WINDOW places apart within the same pass, label and size."""
    carried: pa.RecordBatch | None = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        rows = pa.concat_batches([carried, batch]) if carried is not None else batch
        carried = rows.slice(max(0, rows.num_rows - WINDOW))
        keys = [rows.column(name).to_numpy() for name in ("pass", "label", "size")]
        ids = rows.column("vec_id").to_numpy()
        starts = group_starts(keys)
        left, right = [], []
        for start, end in zip(starts, [*starts[1:], rows.num_rows], strict=True):
            matrix = _matrix(rows.column("vector").slice(start, end - start))
            for apart in range(1, min(WINDOW, end - start - 1) + 1):
                near = np.flatnonzero(np.einsum("ij,ij->i", matrix[:-apart], matrix[apart:]) >= least) + start
                left.append(ids[near])
                right.append(ids[near + apart])
        if left and sum(map(len, left)):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], names=["a", "b"])


def link_embeddings(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Only vectors of equal, non-null label are compared. Vectors that are null,
    zero, or hold null or non-finite numbers have no links. Rows that repeat a
    vec_id share one answer.
    """
    shared_dir(vectors.sparkSession)
    usable = _usable(vectors).dropDuplicates(["vec_id"]).checkpoint()
    ordered = usable.mapInArrow(_passes, "pass int, place long, vec_id long, label int, size int, vector array<double>")
    ordered = ordered.repartitionByRange("pass", "label", "size", "place").sortWithinPartitions("pass", "label", "size", "place")
    groups = connected_components(ordered.mapInArrow(lambda batches: _compare_neighbours(batches, least_cosine), "a long, b long"))
    groups = groups.unionByName(groups.select(F.col("component_id").alias("node"), "component_id").distinct())
    members = usable.join(groups.withColumnRenamed("node", "vec_id"), "vec_id")
    sizes = groups.groupBy("component_id").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    members = members.join(sizes, "component_id").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    # each pair of blocks of a component meets in one group; a block pair holds about 2 * BLOCK_ROWS vectors
    met = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("vec_id", "component_id", "vector", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def count(rows: pa.Table) -> pa.Table:
        matrix, block = _matrix(rows.column("vector")), rows.column("block").to_numpy()
        same = rows.column("low")[0].as_py() == rows.column("high")[0].as_py()
        compared = (
            (matrix[i : i + 512] @ matrix.T >= least_cosine) & (same | (block[i : i + 512, None] != block)) for i in range(0, len(matrix), 512)
        )
        found = np.concatenate([np.count_nonzero(close, axis=1) for close in compared])
        return pa.table({"vec_id": rows.column("vec_id"), "found": pa.array(found - same, pa.int64())})

    links = met.groupBy("component_id", "low", "high").applyInArrow(count, "vec_id long, found long").groupBy("vec_id").agg(F.sum("found").alias("found"))
    answer = vectors.select("vec_id").join(links.join(groups.withColumnRenamed("node", "vec_id"), "vec_id"), "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return answer.select("vec_id", F.coalesce("found", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
