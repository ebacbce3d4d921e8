"""Term feature extraction and a toxicity model over a small set of informative terms."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import (
    pack_binary_array,
    hash_strings,
    segment_ids,
    split_words,
    string_bytes,
)
from riskloom.llm.positive_unlabelled import SparseRows, logistic

# A word's terms are the word itself and its prefixes of these lengths, which match inflected forms.
STEM_CHARS = (4, 5, 6, 7)
# The term columns are followed by an intercept and the log word count.
N_UNPENALISED_COLUMNS = 2
# Strengths are quantized to multiples of this so that totals do not depend on summation order.
STRENGTH_UNIT = 2**-10

_NO_TERM = 0
_TYPICAL_WORDS = 256
_OTHER_SEPARATORS = r"[^\pL\pM\pN\x00-\x7F]+"


class TermBatch:
    """Lowercased words from a batch of non-null texts, with term hashes for each distinct word."""

    def __init__(self, texts: pa.Array):
        lowered = pc.replace_substring_regex(
            pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
        )
        data, offsets = string_bytes(lowered)
        byte_values = np.arange(256, dtype=np.uint8)
        is_word_byte = np.strings.isalnum(byte_values.view("S1")) | (byte_values >= 128)
        cleaned = np.where(is_word_byte, byte_values, np.uint8(ord(" "))).take(data)
        words, self.n_words = split_words(
            pack_binary_array(cleaned, offsets).view(pa.string())
        )
        encoded = words.dictionary_encode()
        self.word_of, self.text_of = encoded.indices.to_numpy(), segment_ids(
            self.n_words
        )

        vocabulary = encoded.dictionary
        n_chars = pc.utf8_length(vocabulary).to_numpy()
        # Invert the hash bits to distinguish a whole word from a stem with the same letters.
        self.terms = [~hash_strings(vocabulary)]
        for length in STEM_CHARS:
            stems = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
            hashes = hash_strings(stems.dictionary)[stems.indices.to_numpy()]
            self.terms.append(np.where(n_chars >= length, hashes, np.uint64(_NO_TERM)))

    def term_totals(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted term hashes with their document frequencies and total strengths."""
        terms = np.setdiff1d(np.concatenate(self.terms), np.uint64([_NO_TERM]))
        _, term_indices, counts = self._occurrences(terms)
        strengths = np.round(_term_strength(counts) / STRENGTH_UNIT) * STRENGTH_UNIT
        totals = np.bincount(term_indices, strengths, len(terms)).astype(np.float64)
        return terms, np.bincount(term_indices, minlength=len(terms)), totals

    def features(self, terms: np.ndarray) -> SparseRows:
        """Build a sparse feature matrix with one row per text.

        There is one column for each of the sorted ``terms``, followed by the unpenalised columns.
        """
        rows, columns, counts = self._occurrences(terms)
        text_ids = np.arange(len(self.n_words))
        return SparseRows(
            (len(text_ids), len(terms) + N_UNPENALISED_COLUMNS),
            np.concatenate([rows, text_ids, text_ids]),
            np.concatenate(
                [columns, np.repeat([len(terms), len(terms) + 1], len(text_ids))]
            ),
            np.concatenate(
                [
                    _term_strength(counts),
                    np.ones(len(text_ids)),
                    np.log1p(self.n_words / _TYPICAL_WORDS),
                ]
            ),
        )

    def _occurrences(
        self, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, index into ``terms`` and count for each text-term pair found."""
        pair_keys = []
        padded = np.append(terms, np.uint64(_NO_TERM))
        for hashes in self.terms:
            positions = np.searchsorted(terms, hashes)
            is_match = (padded[positions] == hashes) & (hashes != _NO_TERM)
            tokens = np.flatnonzero(is_match.take(self.word_of))
            pair_keys.append(
                self.text_of[tokens] * len(padded) + positions[self.word_of[tokens]]
            )
        pairs, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
        return *np.divmod(pairs, len(padded)), counts


def _term_strength(counts: np.ndarray) -> np.ndarray:
    """Return the sublinear term frequency: 1 for the first occurrence, and less for each repeat."""
    return np.log2(1 + counts)


class ToxicityModel(NamedTuple):
    """Sorted term hashes, with weights for each term and for the unpenalised columns."""

    terms: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            logistic(TermBatch(texts).features(self.terms).times(self.weights))
        )
