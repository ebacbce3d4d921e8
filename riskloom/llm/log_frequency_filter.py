"""A log-frequency Bloom filter (Talbot and Osborne, 2007), sharded by key.

A count is quantised to the level ``1 + floor(log2(count))``, and the key is inserted once for every
level up to that one. A lookup probes successive levels until the first miss. Levels are therefore
never underestimated, and the probability of overestimating by ``d`` is the d-th power of the false
positive rate, which is under 2% at the default size. Most n-grams occur once and need one entry.

All bits of an entry are stored in one 64-bit word, so each probe is a single memory access.
"""

from __future__ import annotations

import math

import numpy as np

from riskloom.llm.arrays import mix_bits

BITS_PER_ENTRY = 10
MAX_LEVEL = 63

_BITS_SET = 5
_LEVEL_STEP = 0x9E3779B97F4A7C15


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition unsigned 64-bit keys, so sorted keys get non-decreasing shard ids."""
    return _scale_to_range(keys, np.uint64(n_shards))


def build_shard(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a filter of 64-bit words from distinct keys, sized for the entries their counts need."""
    n_entries = int(np.frexp(counts)[1].sum())
    filter_words = np.zeros(
        max(1, math.ceil(n_entries * bits_per_entry / 64)), np.uint64
    )
    for level in range(1, int(counts.max(initial=0)).bit_length() + 1):
        meets_threshold = counts >= 2 ** (level - 1)
        keys = keys[meets_threshold]
        counts = counts[meets_threshold]
        word_indices, masks = _word_indices_and_masks(
            keys, level, np.uint64(len(filter_words))
        )
        np.bitwise_or.at(filter_words, word_indices, masks)
    return filter_words


def probe_levels(
    keys: np.ndarray, filter_words: np.ndarray, shard_offsets: np.ndarray | None = None
) -> np.ndarray:
    """Return each key's level, or 0 if the key is not found.

    ``filter_words`` holds a single shard, or all shards concatenated at ``shard_offsets``.
    """
    offsets = (
        np.array([0, len(filter_words)]) if shard_offsets is None else shard_offsets
    )
    shard_sizes = np.diff(offsets).astype(np.uint64)
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    for level in range(1, MAX_LEVEL + 1):
        shard_ids = assign_shards(keys, len(shard_sizes))
        word_indices, masks = _word_indices_and_masks(
            keys, level, shard_sizes[shard_ids]
        )
        is_present = filter_words[offsets[shard_ids] + word_indices] & masks == masks
        keys = keys[is_present]
        active_indices = active_indices[is_present]
        if not len(keys):
            break
        levels[active_indices] = level
    return levels


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the expected count per level, assuming count c has probability 1 / (c * (c + 1))."""
    means = np.maximum(1, math.log(2) * 2.0 ** np.arange(MAX_LEVEL + 1) - 0.45)
    means[0] = 0
    return means[levels]


def _word_indices_and_masks(
    keys: np.ndarray, level: int, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix_bits(keys + np.uint64(level * _LEVEL_STEP % 2**64))
    masks = np.zeros(len(keys), np.uint64)
    for hash_index in range(_BITS_SET):
        masks |= np.uint64(1) << (hashes >> 6 * hash_index & 63)
    return _scale_to_range(hashes, n_words), masks


def _scale_to_range(hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Map the upper 32 bits of each hash uniformly onto ``[0, n)``."""
    return ((hashes >> 32) * n >> 32).view(np.int64)
