"""One grouped-summary helper that every report is built from.

``summarize`` groups, aggregates, keeps groups above a minimum and orders with
a deterministic tie-break; with ``limit`` it becomes a top-k that Spark runs as
``TakeOrderedAndProject`` (a per-partition heap, then a merge of k rows per
partition), so the full grouped result is never sorted or gathered.
Aggregations are partial on the map side, so a hot key (one product holding a
large share of all reviews) is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summarize(
    df: DataFrame,
    keys: Sequence[str | Column],
    measures: Sequence[Column],
    order: Sequence[Column] = (),
    where: Column | None = None,
    limit: int | None = None,
) -> DataFrame:
    """``GROUP BY keys`` → ``measures`` → ``HAVING where`` → ``ORDER BY`` → ``LIMIT``."""
    out = df.groupBy(*keys).agg(*measures)
    if where is not None:
        out = out.where(where)
    if order:
        out = out.orderBy(*order)
    if limit is not None:
        out = out.limit(limit)
    return out


def review_count() -> Column:
    return F.count(F.lit(1)).alias("review_count")
