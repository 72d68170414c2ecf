"""Products that the same people review.

A reviewer of n products takes part in n² / 2 pairs, which a few very busy reviewers
would blow up far beyond the data. Two products count only if they share at least
``min_reviewers`` reviewers, and that allows a shortcut which loses no pair: order all
reviewers by how many products they have, and hold back the ``min_reviewers - 1``
busiest of each product. Any ``min_reviewers`` shared reviewers include one that is held
back on neither side. So only pairs under the others are formed, and the few reviewers
held back are looked up for the pairs found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revspark.operators.joins import hot_keys, join_splitting_hot_keys

PRODUCTS_PER_CELL = 500


def reviewed_products(analytics: DataFrame, min_reviewers: int, hot_threshold: int) -> tuple[DataFrame, DataFrame]:
    """Who reviewed what, and the products with at least ``min_reviewers`` reviewers.

    The first has ``user_id``, ``product``, the reviewer's number of ``products`` and
    whether the product ``holds_back`` the reviewer; the second ``product``,
    ``reviewers`` and the reviewers ``held`` back.
    """
    reviewed = analytics.where(F.col("user_id").isNotNull()).select("user_id", F.col("parent_asin").alias("product")).distinct()
    popular = reviewed.groupBy("product").agg(F.count(F.lit(1)).alias("reviewers")).where(F.col("reviewers") >= min_reviewers)
    popular = popular.checkpoint()
    kept = join_splitting_hot_keys(reviewed, popular, "product", hot_keys(reviewed, "product", hot_threshold)).select("user_id", "product")
    kept = kept.checkpoint()
    busy = kept.groupBy("user_id").agg(F.count(F.lit(1)).alias("products"))
    weighed = join_splitting_hot_keys(kept, busy, "user_id", hot_keys(kept, "user_id", hot_threshold)).checkpoint()
    busiest_first = Window.partitionBy("product").orderBy(F.col("products").desc(), F.col("user_id"))
    busiest = weighed.withColumn("place", F.row_number().over(busiest_first)).where(F.col("place") < min_reviewers)
    held = busiest.groupBy("product").agg(F.collect_list("user_id").alias("held"))  # at most min_reviewers - 1 each
    products = popular.join(held, "product", "left").withColumn("held", F.coalesce("held", F.array().cast("array<string>"))).checkpoint()
    flagged = join_splitting_hot_keys(weighed, products, "product", hot_keys(weighed, "product", hot_threshold))
    return flagged.select("user_id", "product", "products", F.array_contains("held", F.col("user_id")).alias("holds_back")), products


def pairs_by_reviewer(reviewed: DataFrame, products_per_cell: int) -> DataFrame:
    """Every two products of a reviewer (``a`` < ``b``), with a row for each reviewer who has both.

    The products of a busy reviewer are dealt into groups, and each two groups meet in a
    cell of their own, so that the pairs of one person spread over many tasks.
    """
    groups = F.ceil(F.col("products") / products_per_cell)
    dealt = reviewed.withColumn("part", F.pmod(F.xxhash64("product"), groups))
    cells = dealt.select(
        "user_id", "product", "part", F.explode(F.sequence(F.lit(0).cast("long"), groups - 1)).alias("other")
    ).select("user_id", "product", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    left = cells.withColumnsRenamed({"product": "a", "part": "part_a"})
    right = cells.withColumnsRenamed({"product": "b", "part": "part_b"})
    met = left.join(right, ["user_id", "low", "high"]).where(F.col("a") < F.col("b"))
    own_cell = (F.least("part_a", "part_b") == F.col("low")) & (F.greatest("part_a", "part_b") == F.col("high"))
    return met.where(own_cell).select("a", "b")


def products_reviewed_together(
    analytics: DataFrame, min_reviewers: int = 3, products_per_cell: int = PRODUCTS_PER_CELL, hot_threshold: int = 1_000_000
) -> DataFrame:
    """Pairs of products that at least ``min_reviewers`` people have both reviewed, each pair once.

    Several reviews of a product by one person count once; rows without a reviewer don't
    count. Needs a checkpoint folder.
    """
    reviewed, products = reviewed_products(analytics, min_reviewers, hot_threshold)
    reviewed = reviewed.checkpoint()
    indexed = reviewed.where(~F.col("holds_back"))
    found = pairs_by_reviewer(indexed, products_per_cell).groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    side = {name: products.select(F.col("product").alias(name), F.col("reviewers").alias(f"of_{name}"), F.col("held").alias(f"held_{name}")) for name in "ab"}
    pairs = found.join(side["a"], "a").join(side["b"], "b")
    # Shared reviewers that a product holds back: both do, or the other one has them indexed.
    both = F.size(F.array_intersect("held_a", "held_b"))
    open_a, open_b = F.array_except("held_a", "held_b"), F.array_except("held_b", "held_a")
    pairs = pairs.where(F.col("shared") + both + F.size(open_a) + F.size(open_b) >= min_reviewers).checkpoint()
    asked = F.concat(
        F.transform(open_a, lambda user: F.struct(F.col("b").alias("product"), user.alias("user_id"))),
        F.transform(open_b, lambda user: F.struct(F.col("a").alias("product"), user.alias("user_id"))),
    )
    more = pairs.select("a", "b", F.inline(asked)).join(indexed.select("product", "user_id"), ["product", "user_id"])
    more = more.groupBy("a", "b").agg(F.count(F.lit(1)).alias("more"))
    total = (F.col("shared") + both + F.coalesce("more", F.lit(0))).alias("shared_reviewers")
    counted = pairs.join(more, ["a", "b"], "left").select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), total, "of_a", "of_b")
    return counted.where(F.col("shared_reviewers") >= min_reviewers).withColumnsRenamed({"of_a": "reviewers_a", "of_b": "reviewers_b"})
