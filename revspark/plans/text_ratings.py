"""The rating that a review's words suggest, to find stars that contradict the text.

A linear model on hashed words predicts the rating. Reviews are dealt into folds by
their text, and each fold is scored by a model fitted on the others, so no review is
judged by a model that has seen it or another copy of its text.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.operators.cleaning import has_valid_rating
from revspark.plans import inputs
from revspark.plans.storage import new_table_path

FOLDS = 5
WORD_FEATURES = 1 << 16
REGULARIZATION = 0.03
MISMATCH = 2.0


def rated_texts(reviews: DataFrame) -> DataFrame:
    """Reviews with a valid rating and some text, their ``words`` and ``fold``."""
    usable = reviews.where(has_valid_rating(F.col("rating")) & F.col("text").rlike(r"\S"))
    # Upper case first: it also joins letters that have two lower-case forms.
    fold = F.pmod(F.xxhash64(F.lower(F.upper("text"))), F.lit(FOLDS)).cast("int")
    return usable.select("review_id", "rating", F.concat_ws(" ", "title", "text").alias("content"), fold.alias("fold"))


def suggested_ratings(texts: DataFrame, features_path: str) -> DataFrame:
    """``predicted_rating`` (1 to 5) for each row of ``rated_texts``, from the other folds.

    The word features are stored at ``features_path`` by fold, so each fit and each
    scoring reads only its own folds. Without any other text, the middle of the scale is
    suggested.
    """
    spark = texts.sparkSession
    words = RegexTokenizer(inputCol="content", outputCol="words", pattern=r"[^\p{L}\p{N}]+")
    counts = HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_FEATURES, binary=True)
    prepared = Pipeline(stages=[words, counts]).fit(texts).transform(texts).select("review_id", "rating", "features", "fold")
    prepared.write.partitionBy("fold").parquet(features_path)
    stored = spark.read.schema(prepared.schema).parquet(features_path)
    scored = stored.where("false").select("review_id", "rating", F.lit(0.0).alias("predicted_rating"))
    for fold in range(FOLDS):
        others, own = stored.where(F.col("fold") != fold), stored.where(F.col("fold") == fold)
        if others.isEmpty():
            scored = scored.unionAll(own.select("review_id", "rating", F.lit(3.0)))
            continue
        model = LinearRegression(labelCol="rating", regParam=REGULARIZATION, standardization=False, maxIter=50, solver="l-bfgs").fit(others)
        within = F.greatest(F.lit(1.0), F.least(F.lit(5.0), F.col("prediction")))
        scored = scored.unionAll(model.transform(own).select("review_id", "rating", within))
    return scored


def star_text_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of the second delivery with the rating their words suggest, and whether the stars contradict it."""
    reviews = spark.read.parquet(inputs.table_path(data_dir, "new_reviews"))
    scored = suggested_ratings(rated_texts(reviews), new_table_path(spark, "rated-words"))
    gap = F.col("rating") - F.col("predicted_rating")
    return scored.select("review_id", "rating", "predicted_rating", gap.alias("gap"), (F.abs(gap) >= MISMATCH).alias("mismatch"))
