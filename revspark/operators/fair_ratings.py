"""Product ratings without the bias of harsh and generous reviewers.

A rating is taken as the overall mean plus an effect of the product plus one of the
reviewer. Both kinds of effects are fitted together by least squares, held near zero by
``restraint`` so that few reviews move little. For given product effects the best reviewer
effects follow at once, which leaves a linear system for the products alone. It is solved
by conjugate gradients; each step passes values from products to reviewers and back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspark.operators.joins import HOT_THRESHOLD, hot_keys, join_splitting_hot_keys


def fair_product_ratings(
    analytics: DataFrame, restraint: float = 5.0, tolerance: float = 2e-4, hot_threshold: int = HOT_THRESHOLD
) -> DataFrame:
    """``review_count``, ``average_rating`` and ``fair_rating`` of each product.

    The fair rating is within ``tolerance`` of the exact solution; it is not clipped to the
    scale of the stars. Rows without a reviewer don't count. Needs a checkpoint folder.
    """
    rated = analytics.where(F.col("user_id").isNotNull()).groupBy("parent_asin", "user_id")
    pairs = rated.agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars")).checkpoint()
    mean = pairs.agg(F.sum("stars") / F.sum("n")).first()[0] or 0.0
    above = F.col("stars") - mean * F.col("n")
    reviewers = pairs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("products"), (F.sum("n") + restraint).alias("weight"), F.sum(above).alias("reviewer_above")
    )
    hot_reviewers = hot_keys(pairs, "user_id", hot_threshold).checkpoint()
    hot_products = hot_keys(pairs, "parent_asin", hot_threshold).checkpoint()
    pairs = join_splitting_hot_keys(pairs, reviewers, "user_id", hot_reviewers).checkpoint()

    # Reviewers of a single product don't tie it to others: their part is a number of that product.
    alone = F.when(F.col("products") == 1, F.col("n") * F.col("n") / F.col("weight")).otherwise(0.0)
    state = pairs.groupBy("parent_asin").agg(
        F.sum("n").alias("review_count"),
        F.sum("stars").alias("stars"),
        (F.sum("n") + restraint - F.sum(alone)).alias("own"),
        F.lit(0.0).alias("effect"),
        F.sum(above - F.col("n") * F.col("reviewer_above") / F.col("weight")).alias("rest"),
    )
    state = state.withColumn("step", F.col("rest") / F.col("own")).checkpoint()
    ties = pairs.where("products > 1").select("parent_asin", "user_id", "n", "weight").checkpoint()

    def through_reviewers(products: DataFrame) -> DataFrame:
        sent = join_splitting_hot_keys(ties, products.select("parent_asin", "step"), "parent_asin", hot_products)
        met = sent.groupBy("user_id").agg((F.sum(F.col("n") * F.col("step")) / F.first("weight")).alias("met"))
        back = join_splitting_hot_keys(ties, met, "user_id", hot_reviewers)
        return back.groupBy("parent_asin").agg(F.sum(F.col("n") * F.col("met")).alias("back"))

    def sizes(products: DataFrame) -> tuple[float, float]:
        """The rest that is still to be explained: its length, and its weighted square."""
        square = F.col("rest") * F.col("rest")
        length, weighted = products.agg(F.sqrt(F.sum(square)), F.sum(square / F.col("own"))).first()
        return length or 0.0, weighted or 0.0

    length, weighted = sizes(state)
    # No effect is further from the solution than the length of the rest over the restraint.
    while length > tolerance * restraint:
        moved = state.join(through_reviewers(state), "parent_asin", "left")
        moved = moved.withColumn("pull", F.col("own") * F.col("step") - F.coalesce("back", F.lit(0.0))).drop("back").checkpoint()
        stride = weighted / moved.agg(F.sum(F.col("step") * F.col("pull"))).first()[0]
        moved = moved.withColumns({"effect": F.col("effect") + stride * F.col("step"), "rest": F.col("rest") - stride * F.col("pull")})
        before = weighted
        length, weighted = sizes(moved)
        state = moved.withColumn("step", F.col("rest") / F.col("own") + weighted / before * F.col("step")).drop("pull")
    average = (F.col("stars") / F.col("review_count")).alias("average_rating")
    return state.select("parent_asin", "review_count", average, (F.lit(mean) + F.col("effect")).alias("fair_rating"))
