"""Labelled examples for classifiers: a bounded sample that never touches held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation and never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, target: str, rows: int) -> DataFrame:
    """doc_id, text and target of at most so many labelled documents, chosen by a hash of their id.

    Labels are a small share of the documents and the chosen ones are at most
    ``rows``, so they are sent to the documents instead of moving texts.
    """
    usable = labels.where(F.col(target).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.groupBy("doc_id").agg(F.max(target).cast("int").alias("target"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
