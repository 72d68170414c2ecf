"""Words of many texts at once, as 64-bit fingerprints."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xFF51AFD7ED558CCD))


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words, cut at ASCII white space, and where each text's words begin (one more at the end).

    With ``lower``, A-Z become a-z first. A null text has no words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if lower:
        texts = pc.ascii_lower(texts)
    split = pc.ascii_split_whitespace(texts)
    real = pc.not_equal(split.values, "")
    kept = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return split.values.filter(real), kept[split.offsets.to_numpy()]


def fingerprints(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).astype(object)
    hashes = pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.zeros(0, np.uint64)
    return hashes[coded.indices.to_numpy(zero_copy_only=False)]


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair."""
    mixed = first * _ODD[0]
    mixed ^= mixed >> np.uint64(32)
    mixed += second
    mixed *= _ODD[1]
    mixed ^= mixed >> np.uint64(29)
    mixed *= _ODD[2]
    mixed ^= mixed >> np.uint64(32)
    return mixed


def window_fingerprints(items: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` items; doubles the run's length, then overlaps two runs."""
    if len(items) < size:
        return np.zeros(0, np.uint64)
    width, level = 1, items
    while 2 * width <= size:
        level = combine(level[:-width], level[width:])
        width *= 2
    rest = size - width
    return combine(level[:-rest], level[rest:]) if rest else level


def window_starts(begins: np.ndarray, size: int) -> np.ndarray:
    """Positions at which a run of ``size`` items stays within its text."""
    lengths = np.diff(begins)
    room = np.repeat(begins[1:], lengths) - np.arange(begins[0], begins[-1])
    return np.flatnonzero(room >= size)
