"""Approximate matching of benchmark passages in texts, using a q-gram filter.

By the q-gram lemma, a passage of ``m`` characters that occurs with at most ``k`` edits shares at
least ``m + 1 - q * (k + 1)`` q-grams with the text, on at most ``k + 1`` adjacent diagonals. Shared
q-grams are counted in overlapping diagonal bands, and only bands that reach this threshold are
verified by alignment. The filter has no false negatives, and verification removes false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    ragged_ranges,
    run_starts,
    slices_by_size,
    string_bytes,
)

HITS_PER_STEP = 2**20
ALIGNMENTS_PER_BATCH = 2**13

_MAX_SLOT_BITS = 23
_SLOTS_PER_GRAM = 32
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a text against a benchmark item.

    Matching is case-insensitive, and runs of non-alphanumeric characters collapse to one space.
    Items are split into passages of ``passage_chars`` with a stride of ``passage_step``; a shorter
    item is a single passage. A text matches if it contains a passage with at most ``error_rate``
    edits per character. Items shorter than ``min_chars`` are not distinctive and never match.
    """

    passage_chars: int = 80
    passage_step: int = 20
    error_rate: float = 0.1
    gram_chars: int = 7
    min_chars: int = 24

    def __post_init__(self):
        if not (0 < self.min_chars <= self.passage_chars and self.passage_step > 0):
            raise ValueError(
                "min_chars must be from 1 to passage_chars, and passage_step positive"
            )
        if (
            self.least_shared(np.arange(self.min_chars, self.passage_chars + 1)).min()
            < 1
        ):
            raise ValueError(
                "A match could share no q-gram; lower gram_chars or error_rate"
            )

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.floor(lengths * self.error_rate + 1e-9).astype(np.int64)

    def least_shared(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams a match must share, for each passage length."""
        return lengths + 1 - self.gram_chars * (self.budget(lengths) + 1)

    @property
    def strip_width(self) -> int:
        """Maximum number of diagonals a match can span. A band is two adjacent strips."""
        return int(self.budget(np.int64(self.passage_chars))) + 1


class PassageIndex(NamedTuple):
    """Concatenated benchmark items, with their passages and a q-gram hash table."""

    chars: np.ndarray
    item_at: np.ndarray
    passage_offsets: np.ndarray
    passage_starts: np.ndarray
    passage_lengths: np.ndarray
    slot_is_used: np.ndarray
    slot_offsets: np.ndarray
    gram_places: np.ndarray


def build_index(items: pa.Array, rule: MatchRule) -> PassageIndex:
    """Build a passage index from non-null item texts."""
    chars, offsets = _normalise(items)
    lengths = np.diff(offsets)
    char_item_ids = segment_ids(lengths).astype(np.int32)
    lengths[lengths > 0] -= chars[offsets[1:][lengths > 0] - 1] == ord(" ")
    is_eligible = lengths >= rule.min_chars

    max_starts = np.maximum(lengths - rule.passage_chars, 0)
    n_passages = is_eligible * (1 + -(-max_starts // rule.passage_step))
    item_ids = segment_ids(n_passages)
    local_starts = (
        ragged_ranges(np.zeros_like(n_passages), n_passages) * rule.passage_step
    )

    positions = ragged_ranges(
        offsets[:-1], is_eligible * (lengths - rule.gram_chars + 1)
    )
    n_slots = 2 ** min(
        (_SLOTS_PER_GRAM * len(positions) + 1).bit_length(), _MAX_SLOT_BITS
    )
    slots = _gram_slots(chars, rule.gram_chars, n_slots)[positions]
    slot_counts = np.bincount(slots, minlength=n_slots)
    return PassageIndex(
        chars=chars,
        item_at=char_item_ids,
        passage_offsets=lengths_to_offsets(n_passages),
        passage_starts=offsets[item_ids]
        + np.minimum(local_starts, max_starts[item_ids]),
        passage_lengths=np.minimum(lengths, rule.passage_chars)[item_ids],
        slot_is_used=slot_counts > 0,
        slot_offsets=lengths_to_offsets(slot_counts).astype(np.int32),
        gram_places=positions[np.argsort(slots, kind="stable")].astype(np.int32),
    )


def find_item_matches(
    texts: pa.Array, index: PassageIndex, rule: MatchRule
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of verified matches as (text indices, item indices, edit distances).

    The same text-item pair may appear more than once.
    """
    chars, offsets = _normalise(texts)
    # Pad between the concatenated texts so that a match spanning two would exceed the edit budget.
    stream = np.insert(chars, np.repeat(offsets, rule.strip_width), 0)
    gap_starts = offsets + rule.strip_width * np.arange(len(offsets))
    for text_positions, item_positions in _find_shared_grams(stream, index, rule):
        passages, diagonals = _find_candidate_bands(
            text_positions, item_positions, index, rule
        )
        for batch_start in range(0, len(passages), ALIGNMENTS_PER_BATCH):
            batch = slice(batch_start, batch_start + ALIGNMENTS_PER_BATCH)
            starts = index.passage_starts[passages[batch]]
            lengths = index.passage_lengths[passages[batch]]
            edits, ends = _banded_edit_distance(
                stream, index.chars, starts, lengths, diagonals[batch], rule
            )
            is_match = edits <= rule.budget(lengths)
            text_ids = (
                np.searchsorted(
                    gap_starts, (ends - 1 - lengths // 2)[is_match], "right"
                )
                - 1
            )
            yield text_ids, index.item_at[starts[is_match]], edits[is_match]


def _normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalise texts as described in :class:`MatchRule`; return code points and text offsets."""
    lowered = pc.utf8_lower(texts)
    utf32_bytes = string_bytes(lowered)[0].tobytes().decode().encode("utf-32-le")
    chars = np.frombuffer(utf32_bytes, "<u4")
    offsets = lengths_to_offsets(pc.utf8_length(lowered).to_numpy())

    alphabet = np.arange(chars.max(initial=0) + 1, dtype="<u4")
    chars = np.where(np.strings.isalnum(alphabet.view("<U1")), alphabet, ord(" ")).take(
        chars
    )
    is_space = chars == ord(" ")
    follows_space = np.concatenate([[True], is_space])
    follows_space[offsets] = True
    is_redundant = is_space & follows_space[:-1]
    return chars[~is_redundant], offsets - np.searchsorted(
        np.flatnonzero(is_redundant), offsets
    )


def _gram_slots(chars: np.ndarray, gram_chars: int, n_slots: int) -> np.ndarray:
    """Hash the q-gram at each position to a slot. Collisions can only increase a band's count."""
    hashes = np.zeros(max(len(chars) - gram_chars + 1, 0), np.uint32)
    for offset in range(gram_chars):
        hashes += chars[offset : offset + len(hashes)]
        hashes *= _GRAM_MULTIPLIER
    return hashes >> (33 - n_slots.bit_length())


def _find_shared_grams(
    stream: np.ndarray, index: PassageIndex, rule: MatchRule
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield stream and item positions of q-gram hits, in chunks overlapping by one match length."""
    slots = _gram_slots(stream, rule.gram_chars, len(index.slot_is_used))
    positions = np.flatnonzero(index.slot_is_used.take(slots))
    if not len(positions):
        return
    slots = slots[positions]
    slot_starts = index.slot_offsets.take(slots)
    counts = index.slot_offsets.take(slots + 1) - slot_starts
    for chunk in slices_by_size(counts, HITS_PER_STEP):
        overlap_end = positions[chunk.stop - 1] + rule.passage_chars + rule.strip_width
        rows = slice(chunk.start, np.searchsorted(positions, overlap_end))
        yield (
            np.repeat(positions[rows], counts[rows]),
            index.gram_places.take(ragged_ranges(slot_starts[rows], counts[rows])),
        )


def _find_candidate_bands(
    text_positions: np.ndarray,
    item_positions: np.ndarray,
    index: PassageIndex,
    rule: MatchRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage index and first diagonal of each band that meets the q-gram threshold."""
    n_chars = len(index.chars)
    n_items = len(index.passage_offsets) - 1
    strips = (text_positions - item_positions + n_chars) // rule.strip_width
    hits = np.sort(strips * n_chars + item_positions)

    # Prefilter on per-item q-gram counts, which already eliminates nearly all bands.
    strips = hits // n_chars
    cells = strips * n_items + index.item_at.take(hits - strips * n_chars)
    cell_starts = run_starts(cells)
    cells = cells[cell_starts]
    counts = np.diff(cell_starts, append=len(hits))
    next_indices = np.minimum(np.searchsorted(cells, cells + n_items), len(cells) - 1)
    band_counts = counts + counts[next_indices] * (
        cells[next_indices] == cells + n_items
    )
    min_shared = rule.least_shared(index.passage_lengths)
    strips, items = np.divmod(cells[band_counts >= min_shared.min()], n_items)

    n_passages = np.diff(index.passage_offsets)[items]
    passages = ragged_ranges(index.passage_offsets[items], n_passages)
    strips = np.repeat(strips, n_passages)
    first_gram = (strips + [[0], [1]]) * n_chars + index.passage_starts[passages]
    last_gram = first_gram + index.passage_lengths[passages] - rule.gram_chars
    n_shared = np.searchsorted(hits, last_gram, "right") - np.searchsorted(
        hits, first_gram
    )
    is_candidate = n_shared.sum(axis=0) >= min_shared[passages]
    return passages[is_candidate], strips[is_candidate] * rule.strip_width - n_chars


def _banded_edit_distance(
    stream: np.ndarray,
    item_chars: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    diagonals: np.ndarray,
    rule: MatchRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's minimum edit distance in its band and the match's end in the stream.

    A match that touches the band's first strip deviates from it by at most one diagonal per edit.
    """
    max_edits = rule.strip_width - 1
    band_offsets = np.arange(rule.strip_width + 2 * max_edits, dtype=np.int32)[:, None]
    origins = starts + diagonals - max_edits
    windows = stream.take(
        origins + np.arange(lengths.max() + len(band_offsets))[:, None], mode="clip"
    )
    costs = np.zeros((len(band_offsets), len(starts)), np.int32)
    for row in range(lengths.max()):
        expected_chars = item_chars.take(starts + row, mode="clip")
        row_costs = costs + (windows[row : row + len(band_offsets)] != expected_chars)
        np.minimum(row_costs[:-1], costs[1:] + 1, out=row_costs[:-1])
        row_costs = np.minimum.accumulate(row_costs - band_offsets) + band_offsets
        costs = np.where(row < lengths, row_costs, costs)
    return costs.min(axis=0), origins + lengths + costs.argmin(axis=0)
