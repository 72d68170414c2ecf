"""Token ids of whole texts by a ``tokenizers`` file that drops white space.

The library spends most of its time on words it has seen before. White space ends
every word of such a file, so texts can be cut there, each distinct word of a batch
encoded once, and the ids put together again; the result equals encoding every whole
text. Words of letters alone are joined and encoded many at a time: their last token
carries the file's end-of-word mark, which tells them apart afterwards.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

SLICE_BYTES = 8 << 20
WORDS_AT_ONCE = 200

# A sign after a plain letter starts a token of its own, so it may be cut off.
_SIGN_AFTER_LETTER = r"([a-zA-Z])([.,;:!?])"


class WordEncoder:
    """Encodes batches of texts; special tokens' strings in a text are ordinary text."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        end_mark = json.loads(definition)["model"].get("end_of_word_suffix")
        if not end_mark or self._encode(["a b"]) != [self._encode(["a"])[0] + self._encode(["b"])[0]]:
            raise ValueError("the tokenizer file must drop white space and mark the ends of words")
        vocabulary = self.tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self._ends_word = np.zeros(self.size, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith(end_mark)]] = True
        self._ignores_case = self._encode(["A"]) == self._encode(["a"])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_batch(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For slices of the texts, in order: all their ids, and the number of ids of each text. A null text has none."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // SLICE_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for start, stop in zip(edges, edges[1:], strict=False):
            yield self._encode_slice(texts.slice(start, stop - start))

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._ignores_case:
            texts = pc.ascii_lower(texts)
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, _SIGN_AFTER_LETTER, r"\1 \2"))
        coded = split.values.dictionary_encode()
        ids, lengths = self._encode_words(coded.dictionary)
        words = coded.indices.to_numpy()
        begins = np.cumsum(lengths) - lengths
        counts = lengths[words]
        before = np.concatenate([[0], np.cumsum(counts)])
        flat = ids[np.repeat(begins[words] - before[:-1], counts) + np.arange(before[-1])]
        return flat, np.diff(before[split.offsets.to_numpy()])

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and the number of ids of each."""
        plain = pc.match_substring_regex(words, r"^\p{L}+$").to_numpy(zero_copy_only=False)
        letters, others = words.filter(pa.array(plain)).to_pylist(), words.filter(pa.array(~plain)).to_pylist()
        groups = [letters[at : at + WORDS_AT_ONCE] for at in range(0, len(letters), WORDS_AT_ONCE)]
        found: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        for group, ids in zip(groups, self._encode([" ".join(group) for group in groups]), strict=True):
            together = np.array(ids, np.uint32)
            ends = np.flatnonzero(self._ends_word[together]) + 1
            if len(ends) != len(group):  # some letter counts as several words once it is lower-cased
                alone = self._encode(group)
                together, ends = np.array([i for one in alone for i in one], np.uint32), np.cumsum([len(one) for one in alone])
            found.append(together)
            counts.append(np.diff(ends, prepend=0))
        alone = self._encode(others)
        found.append(np.array([i for one in alone for i in one], np.uint32))
        counts.append(np.array([len(one) for one in alone], np.int64))
        # Letters come first in ``found``; put all words back in their own order.
        lengths = np.concatenate(counts).astype(np.int64)
        ids, begins = np.concatenate(found), np.cumsum(lengths) - lengths
        place = np.empty(len(words), np.int64)
        place[np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])] = np.arange(len(words))
        ordered = lengths[place]
        before = np.cumsum(ordered) - ordered
        return ids[np.repeat(begins[place] - before, ordered) + np.arange(ordered.sum())], ordered


@lru_cache(maxsize=2)
def word_encoder(definition: bytes) -> WordEncoder:
    """An encoder from the content of a ``tokenizers`` JSON file."""
    return WordEncoder(definition.decode())
