"""Groups of words that differ by a single edit, for normalising spelling variants.

Two words are near if one inserted, deleted or replaced code point turns one into the
other. For that, their common prefix and suffix together must reach the longer length
minus one. So the longer word is cut into a few segments: the edit lies in one of them,
and both words agree on all that comes before and after it. Words that agree so share a
bucket; large buckets are dealt into tiles, and each tile compares all of its words at
once as padded matrices of code points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspark.llm.components import kept

SEGMENTS = 4
TILE_WORDS = 256
PAIRS_AT_ONCE = 1 << 17

# Basic Latin letters and everything from U+00C0 to U+00FF.
WORD_PATTERN = r"([A-Za-z\x{00C0}-\x{00FF}]+)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PAIRS = pa.schema([("left", pa.string()), ("left_n", pa.int64()), ("right", pa.string()), ("right_n", pa.int64())])


def count_words(docs: DataFrame, *, min_length: int = 5, min_count: int = 3, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` for all words of the texts, A-Z lower-cased, that are long and frequent enough."""
    words = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(WORD_PATTERN), 1)).alias("word"))
    counted = words.where(F.length("word") >= min_length).groupBy(F.translate("word", _UPPER, _LOWER).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= min_count)


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words as rows of a matrix padded with 0, and their lengths."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    width = max(int(lengths.max(initial=0)), 1)
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    matrix = np.zeros((len(words), width), np.uint32)
    matrix[np.arange(width) < lengths[:, None]] = points
    return matrix, lengths


def single_edits(matrix: np.ndarray, lengths: np.ndarray, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the pairs of rows are one edit apart, and the length of their common prefix."""
    longer = np.maximum(lengths[one], lengths[other])
    a, b = matrix[one], matrix[other]
    width = matrix.shape[1]
    prefix = np.where((same := a == b).all(axis=1), width, np.argmin(same, axis=1))
    prefix = np.minimum(prefix, np.minimum(lengths[one], lengths[other]))
    # Right-aligned, the common suffix becomes a prefix.
    back = np.arange(width)
    a = np.take_along_axis(a, np.maximum(lengths[one][:, None] - 1 - back, 0), axis=1)
    b = np.take_along_axis(b, np.maximum(lengths[other][:, None] - 1 - back, 0), axis=1)
    suffix = np.where((same := a == b).all(axis=1), width, np.argmin(same, axis=1))
    suffix = np.minimum(suffix, np.minimum(lengths[one], lengths[other]))
    close = np.abs(lengths[one] - lengths[other]) <= 1
    return close & (prefix < longer) & (prefix + suffix >= longer - 1), prefix


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each tile; a pair counts only in the bucket of the segment in which it first differs."""
    for batch in batches:
        sizes = pc.list_value_length(batch["words"]).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes * sizes) // PAIRS_AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        for start, stop in zip(edges, edges[1:], strict=False):
            yield _compare_tiles(batch.slice(start, stop - start), sizes[start:stop])


def _compare_tiles(tiles: pa.RecordBatch, sizes: np.ndarray) -> pa.RecordBatch:
    rows = tiles["words"].flatten()
    words, counts = rows.field("word"), rows.field("n")
    groups = rows.field("part").to_numpy()
    matrix, lengths = code_points(words)
    first = np.cumsum(sizes) - sizes
    # Every word of a tile with every later one.
    tile = np.repeat(np.arange(len(sizes)), sizes)
    after = first[tile] + sizes[tile] - np.arange(len(words)) - 1
    one = np.repeat(np.arange(len(words)), after)
    other = one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(after) - after, after)
    low, high, longer, segment = (tiles[name].to_numpy()[tile[one]] for name in ("low", "high", "longer", "segment"))
    here = (np.minimum(groups[one], groups[other]) == low) & (np.maximum(groups[one], groups[other]) == high)
    here &= np.maximum(lengths[one], lengths[other]) == longer
    one, other, longer, segment = one[here], other[here], longer[here], segment[here]
    near, prefix = single_edits(matrix, lengths, one, other)
    near &= (prefix >= segment * longer // SEGMENTS) & (prefix < (segment + 1) * longer // SEGMENTS)
    pair = pa.array(one[near]), pa.array(other[near])
    return pa.record_batch([values.take(index) for index in pair for values in (words, counts)], schema=_PAIRS)


def near_words(words: DataFrame, *, tile_words: int = TILE_WORDS) -> DataFrame:
    """All pairs of near words among ``words`` (``word``, ``n``), each once: ``left``, ``left_n``, ``right``, ``right_n``."""
    length = F.length("word")
    # As the longer word of a pair or its equal, and as the shorter one.
    sides = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("longer"))
    cut = sides.select("*", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("segment"))
    start, end = (F.floor((F.col("segment") + i) * F.col("longer") / SEGMENTS).cast("int") for i in (0, 1))
    after = F.col("longer") - end
    before_text = F.substring("word", F.lit(1), start)
    after_text = F.substring("word", F.length("word") - after + 1, after)
    keyed = cut.where(start + after <= F.length("word")).select("word", "n", "longer", "segment", F.xxhash64(before_text, after_text).alias("bucket"))
    bucket = ["longer", "segment", "bucket"]
    large = keyed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    parts: Column = F.ceil(F.col("size") / tile_words)
    dealt = keyed.join(large, bucket).withColumn("part", F.pmod(F.xxhash64("word"), parts))
    tiles = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    tiles = tiles.groupBy(*bucket, F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"))
    listed = tiles.agg(F.collect_list(F.struct("word", "n", "part")).alias("words")).where(F.size("words") > 1)
    return listed.drop("bucket").mapInArrow(_compare, "left string, left_n long, right string, right_n long")


def group_spellings(words: DataFrame, *, min_ratio: int = 2, tile_words: int = TILE_WORDS) -> DataFrame:
    """The more common spelling that each of ``words`` (``word``, ``n``) is probably a variant of.

    ``n_near``: how many words are one edit away. ``form``: the most frequent of these
    (``form_n``; of equal ones the first in code-point order), if it occurs at least
    ``min_ratio`` times as often as the word. ``root``: where the forms end, or the word
    itself. ``min_ratio`` must exceed 1, so that forms never lead back.

    Words are taken as they come: each should occur in one row, and null ones are left
    out. No words give no rows.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must exceed 1")
    words = kept(words.where(F.col("word").isNotNull()).select("word", "n"))
    pairs = kept(near_words(words, tile_words=tile_words))
    both = pairs.union(pairs.select("right", "right_n", "left", "left_n")).toDF("word", "own_n", "near", "near_n")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("near"))).alias("best")
    found = both.groupBy("word", "own_n").agg(F.count(F.lit(1)).alias("n_near"), best)
    common = -F.col("best.minus_n") >= min_ratio * F.col("own_n")
    forms = kept(found.select("word", "n_near", F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.minus_n")).alias("form_n")))
    steps = kept(forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    while True:
        # Each jump doubles the distance, and counts grow by min_ratio at every form, so few jumps suffice.
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        jumped = kept(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        steps = jumped.drop("moved")
        if jumped.where("moved").isEmpty():
            break
    grouped = words.join(forms, "word", "left").join(steps, "word", "left")
    return grouped.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root"))
