"""Groups of reviewers who post the same texts as one another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspark.operators.components import components
from revspark.operators.joins import HOT_THRESHOLD, hot_keys, join_splitting_hot_keys


def wording(text: Column, min_words: int) -> Column:
    """A digest of a text's words in their order, whatever its case, markup and punctuation.

    Words are runs of letters of any script. NULL for texts of fewer than ``min_words`` words.
    """
    words = F.regexp_extract_all(F.regexp_replace(text, "<[^>]*>", " "), F.lit(r"(\p{L}+)"), 1)
    return F.when(F.size(words) >= min_words, F.sha2(F.lower(F.array_join(words, " ")), 256))


def reviewer_rings(reviews: DataFrame, min_words: int = 10, hot_threshold: int = HOT_THRESHOLD) -> DataFrame:
    """Reviewers linked by texts that they share, directly or through others.

    A ring bears the name of its first reviewer. Everyone who posted a text is linked to one
    of them, so a text that many people posted adds a link for each, not one for every two.
    ``shared_texts`` counts the texts that at least two of the ring posted. Rows without a
    reviewer or text don't count. Needs a checkpoint folder.
    """
    named = reviews.where(F.col("user_id").isNotNull()).select("user_id", wording(F.col("text"), min_words).alias("wording"))
    posts = named.where(F.col("wording").isNotNull()).distinct().checkpoint()
    texts = posts.groupBy("wording").agg(F.min("user_id").alias("first"), F.count(F.lit(1)).alias("people")).where("people > 1").checkpoint()
    posted = join_splitting_hot_keys(posts, texts, "wording", hot_keys(posts, "wording", hot_threshold))
    members = components(posted.select(F.col("user_id").alias("a"), F.col("first").alias("b"))).withColumnsRenamed({"node": "user_id", "component": "ring"})
    members = members.checkpoint()
    # A reviewer may be the first of very many texts: count these before looking up the ring.
    firsts = texts.groupBy(F.col("first").alias("user_id")).agg(F.count(F.lit(1)).alias("texts"))
    counted = members.join(firsts, "user_id", "left")
    rings = counted.groupBy("ring").agg(F.count(F.lit(1)).alias("ring_size"), F.sum("texts").alias("shared_texts"))
    found = join_splitting_hot_keys(members, rings, "ring", hot_keys(members, "ring", hot_threshold))
    return found.select("user_id", "ring", "ring_size", "shared_texts")
