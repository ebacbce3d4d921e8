"""Hash the n-grams in a batch of texts to 64-bit keys and compute smoothed probabilities."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import hash_strings, mix_bits, lengths_to_offsets, split_words
from riskloom.llm.log_frequency_filter import expected_counts

SCORES_TYPE = (
    "struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>"
)

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""


class Smoothing(NamedTuple):
    """Smoothing parameters: training totals and the lower-order prior's weight in pseudo-counts."""

    n_documents: int
    n_tokens: int
    n_types: int
    prior_strength: float


class NgramBatch:
    """A batch of non-null texts, each tokenized into ASCII-lowercased words plus an end token.

    ``word_keys`` holds the sorted distinct token hashes, and ``word_of`` holds each token's index
    into it. ``ngram_keys`` has one row per n-gram length from 2 to ``order``, with the hash of the
    n-gram ending at each token. The start of a text acts as a context at every order.
    """

    def __init__(self, texts: pa.Array, order: int):
        words, n_words = split_words(pc.ascii_lower(texts))
        encoded = words.dictionary_encode()
        hashes = np.append(
            hash_strings(encoded.dictionary), hash_strings(pa.array([_END_TOKEN]))
        )
        self.word_keys, inverse_indices = np.unique(hashes, return_inverse=True)
        token_ids = np.insert(
            encoded.indices.to_numpy(), np.cumsum(n_words), len(hashes) - 1
        )
        self.word_of = inverse_indices[token_ids]
        self.n_tokens = n_words + 1
        self.firsts = lengths_to_offsets(self.n_tokens)[:-1]

        lower_order_keys = token_keys = self.word_keys[self.word_of]
        self.ngram_keys = np.empty((order - 1, len(token_ids)), np.uint64)
        for row in range(order - 1):
            context_keys = mix_bits(self._previous(lower_order_keys, at_start=row + 1))
            lower_order_keys = self.ngram_keys[row] = mix_bits(
                context_keys + token_keys
            )

    def scores(
        self, word_counts: np.ndarray, ngram_levels: np.ndarray, smoothing: Smoothing
    ) -> pa.StructArray:
        """Compute one ``SCORES_TYPE`` row per text from word key counts and n-gram key levels."""
        counts = word_counts[self.word_of].astype(np.float64)
        n_known = self._per_text((counts > 0).astype(np.int64))
        probs = (counts + 0.5) / (smoothing.n_tokens + 0.5 * (smoothing.n_types + 1))
        base_scores = self._per_text(np.log10(probs))
        prior_strength = smoothing.prior_strength
        for levels in ngram_levels.reshape(self.ngram_keys.shape):
            context_counts = self._previous(counts, at_start=smoothing.n_documents)
            # An n-gram cannot outnumber its prefix or suffix; capping corrects most false positives.
            counts = np.minimum(
                expected_counts(levels), np.minimum(context_counts, counts)
            )
            probs = (counts + prior_strength * probs) / (
                context_counts + prior_strength
            )
        return pa.StructArray.from_arrays(
            [self.n_tokens, n_known, base_scores, self._per_text(np.log10(probs))],
            ["n_tokens", "n_known", "base_score", "score"],
        )

    def _previous(self, values: np.ndarray, at_start: int) -> np.ndarray:
        previous = np.roll(values, 1)
        previous[self.firsts] = at_start
        return previous

    def _per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.firsts)
