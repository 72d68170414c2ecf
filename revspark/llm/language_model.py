"""Scoring texts with an interpolated bigram model of the corpus.

The probability of a token mixes its relative frequency after the token before it,
its relative frequency anywhere and an equal share for every token. The mixture
depends on how often the token before was seen. Its weights are learned by
expectation-maximisation on held-out counts: each training token is taken out of
the counts it is then predicted from.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspark.llm.chunks import CHUNK_BYTES, answers_of, ask, corpus_counts, gather_chunks, with_answers
from revspark.llm.words import combine, fingerprints, split_words

_END, _START = np.uint64(0x632BE59BD9B4E019), np.uint64(0xD6E8FEB86659FD93)
BUCKETS = 64  # by the power of two below the count of the token before
STEPS = 4  # held-out probabilities are counted in steps of a quarter of a power of two
NEVER = 255
ROUNDS = 40

_SCORES = "id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _tokens(documents: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every token, of every pair of neighbours, and where each document begins."""
    words, begins = split_words(documents["text"].combine_chunks(), lower=True)
    begins = begins + np.arange(len(begins))
    ends = begins[1:] - 1
    is_end = np.zeros(begins[-1], bool)
    is_end[ends] = True
    tokens = np.full(begins[-1], _END, np.uint64)
    tokens[~is_end] = fingerprints(words)
    before = np.roll(tokens, 1)
    before[begins[:-1]] = _START
    # Odd keys are single tokens, even ones pairs.
    return tokens | np.uint64(1), combine(before, tokens) & ~np.uint64(1), begins


def _counted(documents: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    tokens, pairs, begins = _tokens(documents)
    train = np.repeat(documents["train"].to_numpy().astype(np.int64), np.diff(begins))
    keys, place = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([train, train]), len(keys)).astype(np.int64)


class _Counts:
    """The corpus counts behind each token of a chunk."""

    def __init__(self, documents: pa.Table, answers: pa.Table):
        tokens, pairs, self.begins = _tokens(documents)
        keys, place = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)
        counts = answers_of(answers, keys)[place]
        self.token, self.pair = counts[: len(tokens)], counts[len(tokens) :]
        self.total = sum(answers["total"].to_pylist())
        self.distinct = sum(answers["items"].to_pylist())
        self.before = np.roll(self.token, 1)
        end = np.searchsorted(keys, _END | np.uint64(1))
        self.before[self.begins[:-1]] = answers_of(answers, keys)[end]  # as many starts as ends
        self.bucket = np.frexp(self.before)[1]


def _steps(share: np.ndarray) -> np.ndarray:
    """Probabilities in whole steps below 1; ``NEVER`` for zero."""
    with np.errstate(divide="ignore"):
        return np.where(share > 0, np.minimum(np.rint(-STEPS * np.log2(share)), NEVER - 1), NEVER).astype(np.int64)


def learn_weights(held_out: pd.DataFrame) -> np.ndarray:
    """Mixture weights (pair, token, equal share) of each bucket by expectation-maximisation.

    ``held_out`` counts training tokens by bucket and by their three probabilities in steps.
    """
    weights = np.full((BUCKETS, 3), 1 / 3)
    parts = held_out[["pair", "token", "equal"]].to_numpy()
    shares = np.where(parts == NEVER, 0.0, np.exp2(-parts / STEPS))
    bucket, count = held_out["bucket"].to_numpy(), held_out["count"].to_numpy(np.float64)
    for _ in range(ROUNDS):
        parts = weights[bucket] * shares
        parts *= (count / parts.sum(axis=1))[:, None]
        sums = np.zeros((BUCKETS, 3))
        np.add.at(sums, bucket, parts)
        sums += 1e-3  # a bucket never seen keeps equal weights, and no weight becomes 0
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_texts(
    docs: DataFrame, train: Column, *, id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Log10 probability of each text under a model learned from the rows where ``train`` holds.

    Tokens are the words of the text, A-Z in lower case, and one end. Returns ``id``,
    ``train``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (token frequencies with one added to every count) and ``score``. A null
    or empty text is an end alone. Null and repeated ids are scored row by row; a null
    ``train`` is false. Without training rows every token has an equal share.
    """
    inner = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"), F.coalesce(train, F.lit(False)).alias("train")
    )
    chunks = gather_chunks(inner, "id", "text", chunk_bytes)
    answers = ask(chunks, _counted, corpus_counts)

    def held_out(documents: pa.Table, answers: pa.Table) -> pa.Table:
        """Predict each training token from the counts without it."""
        counts = _Counts(documents, answers)
        train = np.repeat(documents["train"].to_numpy(), np.diff(counts.begins))
        pair, token, before = (part[train] for part in (counts.pair, counts.token, counts.before))
        shares = (
            (pair - 1) / np.maximum(before - 1, 1),
            (token - 1) / max(counts.total - 1, 1),
            np.full(len(pair), 1 / (counts.distinct + 1)),
        )
        code = np.frexp(before - 1)[1].astype(np.int64)
        for share in shares:
            code = code * 256 + _steps(share)
        codes, number = np.unique(code, return_counts=True)
        parts = [codes >> 24, codes >> 16 & 255, codes >> 8 & 255, codes & 255, number]
        return pa.table(parts, names=["bucket", "pair", "token", "equal", "count"])

    def weights(counts: pa.Table) -> pa.Table:
        return pa.table({"weights": pa.array([learn_weights(counts.to_pandas()).ravel().tolist()])})

    grid = "bucket long, pair long, token long, equal long, count long"
    seen = with_answers(chunks, answers, held_out, grid).groupBy("bucket", "pair", "token", "equal").agg(F.sum("count").alias("count"))
    # The grid's size does not grow with the corpus, so one task learns from it. The
    # row of zero tokens lets it answer for an empty corpus.
    nothing = docs.sparkSession.createDataFrame([(0, 0, 0, 0, 0)], grid)
    learned = seen.unionByName(nothing).groupBy().applyInArrow(weights, "weights array<double>")

    def score(documents: pa.Table, answers: pa.Table) -> pa.Table:
        counts = _Counts(documents, answers)
        mix = np.array(answers["weights"].drop_null()[0].as_py()).reshape(BUCKETS, 3)[counts.bucket]
        equal = 1 / (counts.distinct + 1)
        seen_before = np.maximum(counts.before, 1)
        chance = mix[:, 0] * counts.pair / seen_before + mix[:, 1] * counts.token / max(counts.total, 1) + mix[:, 2] * equal
        # After a token never seen, and without training data, the missing parts go to the others.
        known = mix[:, 0] * (counts.before > 0) + mix[:, 1] * (counts.total > 0) + mix[:, 2]
        base = np.log10((counts.token + 1) / (counts.total + counts.distinct + 1))
        begins, number = counts.begins[:-1], len(documents)
        columns = [
            documents["id"],
            documents["train"],
            pa.array(np.diff(counts.begins)),
            pa.array(np.add.reduceat((counts.token > 0).astype(np.int64), begins)),
            pa.array(np.full(number, counts.total, np.int64)),
            pa.array(np.add.reduceat(base, begins)),
            pa.array(np.add.reduceat(np.log10(chance / known), begins)),
        ]
        return pa.table(columns, names=[c.split()[0] for c in _SCORES.split(", ")])

    # The answer of the first range brings each chunk the weights.
    weighted = answers.crossJoin(F.broadcast(learned)).withColumn("weights", F.when(F.array_contains("source", 0), F.col("weights")))
    return with_answers(chunks, weighted, score, _SCORES)
