"""Products that a reviewer is likely to turn to next.

A product scores by how many of all reviewers have it, plus how many of those who share a
product with this reviewer have it, averaged over the reviewer's products. Both are shares
between 0 and 1, so where shared reviewers tell nothing, popularity decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revspark.operators.joins import HOT_THRESHOLD, hot_keys, join_splitting_hot_keys
from revspark.operators.together import products_reviewed_together

# Each review brings forward some fifty candidates; a task sums up about this many.
CANDIDATES_PER_TASK = 1_000_000


def followers(reviewed: DataFrame, per_product: int, hot_threshold: int) -> DataFrame:
    """For each product the ``per_product`` others that most of its reviewers also have, with their share ``chance``."""
    pairs = products_reviewed_together(reviewed, hot_threshold=hot_threshold)
    one = pairs.select(F.col("product_a").alias("parent_asin"), F.col("product_b").alias("next"), F.expr("shared_reviewers / reviewers_a").alias("chance"))
    other = pairs.select("product_b", "product_a", F.expr("shared_reviewers / reviewers_b"))
    likeliest = Window.partitionBy("parent_asin").orderBy(F.col("chance").desc(), "next")
    return one.union(other).withColumn("place", F.row_number().over(likeliest)).where(F.col("place") <= per_product).drop("place")


def recommend_products(
    known: DataFrame,
    n: int = 10,
    per_product: int = 50,
    hot_threshold: int = HOT_THRESHOLD,
    candidates_per_task: int = CANDIDATES_PER_TASK,
) -> DataFrame:
    """The ``n`` best products new to each reviewer of ``known``, by ``rank``; fewer only if fewer exist.

    Rows without a reviewer don't count, repeated ones once. Needs a checkpoint folder.
    """
    reviewed = known.where(F.col("user_id").isNotNull()).select("user_id", "parent_asin").distinct().checkpoint()
    people = reviewed.groupBy("user_id").agg(F.count(F.lit(1)).alias("products")).checkpoint()
    total, most, rows = people.agg(F.count(F.lit(1)), F.max("products"), F.sum("products")).first()
    popular = reviewed.groupBy("parent_asin").agg((F.count(F.lit(1)) / F.lit(max(total, 1))).alias("popularity")).checkpoint()

    # Among the first n + m popular products, someone who has m products finds n new ones.
    first = popular.orderBy(F.col("popularity").desc(), "parent_asin").limit(n + (most or 0))
    ranking = first.withColumn("place", F.row_number().over(Window.orderBy(F.col("popularity").desc(), "parent_asin"))).checkpoint()
    places = people.select("user_id", F.explode(F.sequence(F.lit(1), F.col("products").cast("int") + n)).alias("place"))
    liked_by_all = join_splitting_hot_keys(places, ranking, "place", hot_keys(places, "place", hot_threshold))

    suggested = followers(reviewed, per_product, hot_threshold).join(popular.withColumnsRenamed({"parent_asin": "next"}), "next")
    lists = suggested.groupBy("parent_asin").agg(F.collect_list(F.struct("next", "chance", "popularity")).alias("suggested"))  # per_product each
    weighed = join_splitting_hot_keys(reviewed, people, "user_id", hot_keys(reviewed, "user_id", hot_threshold))
    similar = join_splitting_hot_keys(weighed, lists, "parent_asin", hot_keys(reviewed, "parent_asin", hot_threshold))
    liked_by_similar = similar.select("user_id", "products", F.inline("suggested"))

    candidates = (
        liked_by_similar.select("user_id", F.col("next").alias("parent_asin"), (F.col("chance") / F.col("products")).alias("chance"), "popularity", F.lit(False).alias("had"))
        .union(liked_by_all.select("user_id", "parent_asin", F.lit(0.0), "popularity", F.lit(False)))
        .union(reviewed.select("user_id", "parent_asin", F.lit(0.0), F.lit(0.0), F.lit(True)))
    )
    # Dealt out before any sum: a popular product has a row for each of its reviewers and suggestions.
    tasks = ((rows or 0) * (per_product + 2) + total * n) // candidates_per_task + 1
    candidates = candidates.repartition(tasks, "user_id", "parent_asin")
    # Rounded, so that the order of a sum does not decide between equal products.
    score = F.round(F.sum("chance") + F.max("popularity"), 12)
    scored = candidates.groupBy("user_id", "parent_asin").agg(score.alias("score"), F.bool_or("had").alias("had")).where(~F.col("had"))
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "parent_asin")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select("user_id", "rank", "parent_asin")
