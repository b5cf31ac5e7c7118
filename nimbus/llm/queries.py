"""The operators applied to the tables of a folder: documents, embeddings, pages, benchmark and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm import bpe, decontamination, licenses, neighbours, ngrams, pseudonyms, quality, repeats, simhash, toxicity, warc
from nimbus.sources.workspace import new_workdir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses does each document mention, and where?"""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which vectors of a label nearly repeat each other?"""
    return neighbours.link_embeddings(_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of earlier documents?"""
    return repeats.remove_repeats(_table(spark, data_dir, "documents")).drop("kept")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents nearly repeat each other, word for word?"""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is each document toxic, and which labelled ones are nearest?"""
    documents = _table(spark, data_dir, "documents")
    return toxicity.toxicity_scores(documents, toxicity.fit_toxicity(documents, _table(spark, data_dir, "labels")))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of personal values."""
    return pseudonyms.pseudonymise(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files and list what the archives hold."""
    files = warc.write_archives(_table(spark, data_dir, "pages"), new_workdir(spark, "archives"))
    page = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).cast("long")
    return warc.read_archives(files).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is the text of each document good?"""
    documents = _table(spark, data_dir, "documents")
    return quality.quality_scores(documents, quality.fit_quality(documents, _table(spark, data_dir, "labels")))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids, and of the bytes they decode to."""
    coded = bpe.decode(bpe.encode(_table(spark, data_dir, "documents")))
    tokens = (F.octet_length("token_ids") / 4).cast("long")
    return coded.select("doc_id", tokens.alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text_bytes", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, also with changed numbers or names?"""
    return decontamination.find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is each text, by a language model of six documents in seven?"""
    documents = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = ngrams.fit_language_model(documents.where(~held_out))
    scores = ngrams.language_model_scores(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
