"""The operators applied to the tables of a data folder.

Each function takes a session and the folder and returns one row per document,
piece or neighbour, with checksums in place of long values.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.llm import jaccard, language_model, nearest, packing, pii, quality, repeats, sequence_files, substrings, tokens, topk, vectors
from revspark.plans.storage import new_table_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies among packed sequences of at most 1024 tokens."""
    packed = packing.pack_documents(_documents(spark, data_dir), _vocabulary("byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_length"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document keeps after passages of 13 words or more from earlier documents go."""
    kept = substrings.remove_repeats(_documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every text and the bytes they decode to."""
    decoded = tokens.round_trip(_documents(spark, data_dir), _vocabulary("byte_bpe_50k.tiktoken"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is under a language model of six sevenths of the corpus."""
    left_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = language_model.score_texts(_documents(spark, data_dir), ~left_out)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    found = jaccard.similar_texts(_documents(spark, data_dir))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    model = quality.learn_quality(docs, labels.where(~held_out))
    scored = quality.with_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet").where(vectors.usable(F.col("embedding")))
    return rows.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))


def highest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector, in steps of 1/256 per component."""
    rows = _vectors(spark, data_dir).withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    found = topk.highest_products(rows, rows.where("id % 50 = 0"), k=5)
    return found.withColumn("score", F.col("score").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    rows = _vectors(spark, data_dir).where(F.exists("vector", lambda x: x != 0))
    return nearest.nearest_rows(rows, rows.where("id % 100 = 0"), k=10)


def _is_kind(kind: int) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds email and network addresses, card and phone numbers."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    found = pii.with_spans(docs, pii.learn_proposals(docs))
    names = F.array(*map(F.lit, pii.KINDS))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("base", _is_kind(i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def bytes_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes each document keeps after strings of 400 bytes that occur twice go."""
    kept = repeats.remove_repeated_bytes(_documents(spark, data_dir))
    return kept.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def sequence_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as it lies in files of equal-length sequences, read back from these."""
    out_dir = new_table_path(spark, "sequences")
    files = sequence_files.write_sequences(_documents(spark, data_dir), _vocabulary("word_bpe_49k.json"), out_dir)
    return sequence_files.read_documents(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
