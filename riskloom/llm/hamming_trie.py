"""Task-local Hamming distance self-join of 64-bit fingerprints, using a binary trie per bucket."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from riskloom.llm.arrays import run_starts

BITS = 64
ALL_BITS = 2**BITS - 1
PAIRS_PER_STEP = 2**16


class FingerprintTries:
    """One path-compressed binary trie per bucket.

    The fingerprints must be sorted by bucket, and distinct and ascending within each. Node ``i`` is
    the leaf of fingerprint ``i``; node ``n + i`` branches between fingerprints ``i - 1`` and ``i``.
    A node's ``known`` mask covers the common prefix of all fingerprints in its subtree.
    """

    def __init__(self, buckets: np.ndarray, fingerprints: np.ndarray):
        n = self.n_leaves = len(fingerprints)
        self.bits = np.tile(fingerprints, 2)
        self.known = np.full(2 * n, ALL_BITS, np.uint64)
        self.zero_child, self.one_child = np.zeros((2, 2 * n), np.int64)

        bucket_starts = run_starts(buckets)
        adjacent_xor = fingerprints ^ np.roll(fingerprints, 1)
        adjacent_xor[bucket_starts] = 0
        # Merge adjacent subtries from the lowest bit up, indexing each by its first and last leaf.
        root_of, last_leaf, first_leaf = np.tile(np.arange(n), (3, 1))
        for bit in range(BITS):
            splits = np.flatnonzero(adjacent_xor >> np.uint64(bit) == 1)
            first = first_leaf[splits - 1]
            last = last_leaf[splits]
            branch = n + splits
            self.zero_child[branch], self.one_child[branch] = (
                root_of[first],
                root_of[splits],
            )
            self.known[branch] = ALL_BITS & (ALL_BITS << (bit + 1))
            root_of[first], last_leaf[first], first_leaf[last] = branch, last, first
        self.roots = root_of[bucket_starts]

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of leaf pairs from the same trie within Hamming distance ``max_distance``.

        Node pairs are traversed from the roots. The distance between their prefixes never decreases
        with depth, so a pair over the threshold is pruned along with its descendants.
        The traversal is depth-first and batched to bound the number of pairs in memory.
        """
        stack = [(self.roots, self.roots)]
        while stack:
            left, right = stack.pop()
            diff_bits = (
                (self.bits[left] ^ self.bits[right])
                & self.known[left]
                & self.known[right]
            )
            in_range = np.bitwise_count(diff_bits) <= max_distance
            both_leaves = np.maximum(left, right) < self.n_leaves
            is_match = in_range & both_leaves & (left != right)
            if is_match.any():
                yield left[is_match], right[is_match]
            left, right = self._descend(
                left[in_range & ~both_leaves], right[in_range & ~both_leaves]
            )
            for start in range(0, len(left), PAIRS_PER_STEP):
                batch = slice(start, start + PAIRS_PER_STEP)
                stack.append((left[batch], right[batch]))

    def _descend(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the shallower node of each pair into its children, without duplicating pairs."""
        is_self_pair = left == right
        zero = self.zero_child[left[is_self_pair]]
        one = self.one_child[left[is_self_pair]]
        left = left[~is_self_pair]
        right = right[~is_self_pair]
        left_is_deeper = self.known[left] > self.known[right]
        shallow, deep = np.where(left_is_deeper, [right, left], [left, right])
        return (
            np.concatenate(
                [zero, zero, one, self.zero_child[shallow], self.one_child[shallow]]
            ),
            np.concatenate([zero, one, one, deep, deep]),
        )


def label_components(
    n_nodes: int, edges: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` with the smallest node id in their connected component."""
    labels = np.arange(n_nodes)
    for left, right in edges:
        while (unmerged := labels[left] != labels[right]).any():
            left = labels[left[unmerged]]
            right = labels[right[unmerged]]
            np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent_labels := labels[labels], labels):
                labels = parent_labels
    return labels
