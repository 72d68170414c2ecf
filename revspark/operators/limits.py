"""Fitted statistics: 99th-percentile outlier caps and min-max scaling bounds.

Each statistic is a one-row DataFrame, not a Python number, so the jobs stay
lazy and the value reaches the data through a broadcast of that single row.

The default cap is approximate: Spark's ``percentile_approx`` keeps a
Greenwald-Khanna sketch per partition and merges them, so its memory is fixed
whatever the number of rows; with accuracy 1000 the returned value is an input
value whose rank lies within 0.001 N of 0.99 N. The exact form is for checking:
it narrows the wanted rank down between two approximate quantiles at a time, so
no task holds more than a sketch, however many distinct values there are.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspark.operators.cleaning import impute_price, parse_product_lines

QUANTILE = 0.99
ACCURACY = 1000


def nth_smallest(values: DataFrame, column: str, n: int, accuracy: int = ACCURACY) -> float | None:
    """The ``n``-th smallest (from 1) of a column without NULL or NaN; None if there are fewer.

    Two approximate quantiles around the wanted rank are counted exactly; the value is one
    of them or lies between, where a small share of the rows is left for the next round.
    Only these two values and three counts reach the driver.
    """
    value, left = F.col(column), values
    while True:
        rows = left.count()
        if not 1 <= n <= rows:
            return None
        shares = [min(max(n / rows + side * 2 / accuracy, 0.0), 1.0) for side in (-1, 1)]
        low, high = left.agg(F.percentile_approx(value, shares, accuracy)).first()[0]
        below, up_to_low, below_high, up_to_high = left.agg(
            F.count_if(value < low), F.count_if(value <= low), F.count_if(value < high), F.count_if(value <= high)
        ).first()
        if below < n <= up_to_low:
            return low
        if below_high < n <= up_to_high:
            return high
        if n <= below:
            left = left.where(value < low)
        elif n > up_to_high:
            left, n = left.where(value > high), n - up_to_high
        else:
            left, n = left.where((value > low) & (value < high)), n - up_to_low


def quantile_limit(
    df: DataFrame, column: str, name: str, exact: bool = False, q: float = QUANTILE, accuracy: int = ACCURACY
) -> DataFrame:
    """One row with the ``q`` quantile of the non-NULL (and non-NaN) values of
    ``column`` as a double; NULL when there is no value. The exact form is the smallest
    value that at least a share ``q`` of the rows don't exceed, and is computed at once."""
    values = df.where(F.col(column).isNotNull() & ~F.isnan(F.col(column)))
    if not exact:
        return values.agg(F.percentile_approx(column, q, accuracy).cast("double").alias(name))
    values = values.select(column).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The share as written: as a binary number, 0.99 would round some ranks up.
        found = nth_smallest(values, column, max(1, math.ceil(Fraction(str(q)) * values.count())), accuracy)
    finally:
        values.unpersist()
    return df.sparkSession.range(1).select(F.lit(found).cast("double").alias(name))


def helpful_vote_limit(reviews: DataFrame, exact: bool = False) -> DataFrame:
    """Cap for helpful votes, fitted on every raw review row with a vote."""
    return quantile_limit(reviews.select("helpful_vote"), "helpful_vote", "helpful_vote_limit", exact)


def raw_prices(product_lines: DataFrame) -> DataFrame:
    """Known non-negative prices of all metadata lines, repeats kept."""
    parsed = parse_product_lines(product_lines)
    return parsed.select("price").where(F.col("price") >= 0)


def price_limit(product_lines: DataFrame, exact: bool = False) -> DataFrame:
    """Cap for prices, fitted on known non-negative raw prices (real zeros count)."""
    return quantile_limit(raw_prices(product_lines), "price", "price_limit", exact)


def helpful_vote_limit_by_category(reviews: DataFrame) -> DataFrame:
    """Per source category: votes counted and the approximate 99th percentile.

    One aggregation with a fixed-size sketch per category, so a category with a
    third of all rows costs no more memory than a small one.
    """
    votes = reviews.select("source_category", "helpful_vote").where(F.col("helpful_vote").isNotNull())
    return votes.groupBy("source_category").agg(
        F.count(F.lit(1)).alias("votes"),
        F.percentile_approx("helpful_vote", QUANTILE, ACCURACY).cast("double").alias("helpful_vote_limit"),
    )


def capped_price(products: DataFrame, limit: DataFrame) -> DataFrame:
    """Products with ``price_imputed`` and ``price_capped`` at ``limit.price_limit``."""
    return (
        products.crossJoin(F.broadcast(limit))
        .withColumn("price_imputed", impute_price(F.col("price")))
        .withColumn("price_capped", F.least(F.col("price_imputed"), F.col("price_limit")))
        .drop("price_limit")
    )


def price_bounds(capped_products: DataFrame) -> DataFrame:
    """One row: min and max of the capped price over the given products."""
    return capped_products.agg(F.min("price_capped").alias("min_price"), F.max("price_capped").alias("max_price"))
