"""The many-to-one review–product join with hot products split off.

One product can hold a large share of all reviews (a tenth, or a third). In a
plain shuffle join all of its reviews meet in one task. Here the products with
at least ``hot_threshold`` reviews are found by one narrow aggregate over the
raw reviews (partial on the map side); their number is at most
``rows / hot_threshold``, so that key list, and the matching product rows, have
a proven size bound and are broadcast. Reviews of hot products join there
without any shuffle; all other reviews take the ordinary shuffle join, where
no key holds more than ``hot_threshold`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A product with at least this many raw review rows joins through the broadcast path.
HOT_THRESHOLD = 1_000_000


def hot_keys(raw: DataFrame, key: str, hot_threshold: int = HOT_THRESHOLD) -> DataFrame:
    """Keys with at least ``hot_threshold`` rows (at most rows / threshold keys)."""
    counts = raw.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") >= hot_threshold).select(key)


def join_splitting_hot_keys(facts: DataFrame, dimension: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Inner join of ``facts`` to a dimension with one row per ``key``; rows
    whose key is in ``hot`` join against the broadcast hot part of the
    dimension, the rest through a shuffle join."""
    flags = F.broadcast(hot.select(key, F.lit(True).alias("_hot")))
    marked = facts.join(flags, key, "left")
    hot_facts = marked.where(F.col("_hot")).drop("_hot")
    cold_facts = marked.where(F.col("_hot").isNull()).drop("_hot")
    hot_dimension = dimension.join(flags, key, "left_semi")
    hot_part = hot_facts.join(F.broadcast(hot_dimension), key, "inner")
    cold_part = cold_facts.join(dimension, key, "inner")
    return hot_part.unionByName(cold_part)


def key_pieces(raw: DataFrame, key: str, rows_per_piece: int) -> DataFrame:
    """Keys with more than ``rows_per_piece`` rows, and the number of ``_pieces`` that
    hold about so many each (at most rows / rows_per_piece keys)."""
    counts = raw.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    pieces = F.ceil(F.col("_rows") / rows_per_piece).cast("int").alias("_pieces")
    return counts.where(F.col("_rows") > rows_per_piece).select(key, pieces)


def deal_by_key(facts: DataFrame, key: str, within: Sequence[str], pieces: DataFrame) -> DataFrame:
    """Partition ``facts`` by ``key`` and ``_piece``; rows that agree in ``key`` and ``within`` share a piece."""
    piece = F.pmod(F.xxhash64(*within), F.coalesce("_pieces", F.lit(1))).cast("int")
    marked = facts.join(F.broadcast(pieces), key, "left")
    return marked.withColumn("_piece", piece).drop("_pieces").repartition(key, "_piece")


def copy_to_pieces(dimension: DataFrame, key: str, pieces: DataFrame) -> DataFrame:
    """The rows of ``dimension`` once for each ``_piece`` of their key."""
    marked = dimension.join(F.broadcast(pieces), key, "left")
    numbers = F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1)
    return marked.withColumn("_piece", F.explode(numbers)).drop("_pieces")
