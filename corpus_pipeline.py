"""Turns raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes a session, the documents that the step
before kept and the data folder; all but the last return documents with the same
columns. ``run`` writes every step's result as a table and reads it for the next, so
that a lost executor costs a re-read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.llm import jaccard, packing, pii, quality, substrings
from revspark.plans.storage import new_table_path

SMALLEST_QUALITY = 0.3
REPEATED_WORDS = 50


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier, learned from the folder's labels, rejects."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    scored = quality.with_quality(docs, quality.learn_quality(docs, labels), score_col="quality_score")
    return scored.where(F.col("quality_score") >= SMALLEST_QUALITY).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that shares at least 80 % of its five-word runs."""
    groups = jaccard.similar_texts(docs, shingle_words=5, percent=80)
    copies = groups.where("id != component").select(F.col("id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document holds."""
    cut = substrings.remove_repeats(docs, window=REPEATED_WORDS, keep_untouched=True)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace email and network addresses, card and phone numbers by their kinds."""
    found = pii.with_spans(docs, pii.learn_proposals(docs))
    masked = found.withColumn("text", F.when(F.size("spans") > 0, pii.masked(F.col("text"), F.col("spans"))).otherwise(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of at most 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences of the folder's documents."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = new_table_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
