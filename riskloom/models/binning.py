"""Bin training rows into compact blocks for repeated passes during boosting.

Features with few bins are bundled as the digits of one mixed-radix code. The encoding is lossless,
so a histogram of a bundle's codes gives the histograms of all its features. Bundles are packed in
pairs into the low and high bits of one integer, so both can be read and counted together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from riskloom.columns import FEATURES, FOLD, TARGET
from riskloom.functions.arrays import to_matrix
from riskloom.functions.draws import random_fraction, random_long
from riskloom.workspace import register_module_by_value

register_module_by_value(__name__)

# Approximate sample size for bin edges. As in Spark ML, max_bins squared is used if it is larger.
EDGE_SAMPLE_ROWS = 10_000
CODES_PER_BUNDLE = 32

_ROWS_PER_CHUNK = 10_000
_CHUNKS_PER_BLOCK = 12


class FeatureBundles(NamedTuple):
    """Each feature's bin count, bundle index and stride in the bundle's mixed-radix code.

    ``bits`` is the bit width of the largest bundle's codes.
    """

    sizes: np.ndarray
    bundle: np.ndarray
    strides: np.ndarray
    bits: int

    @classmethod
    def of(cls, edges: Sequence[np.ndarray]) -> FeatureBundles:
        """Assign features to bundles using first-fit decreasing on their bin counts."""
        sizes = np.array([len(feature_edges) + 1 for feature_edges in edges])
        bundle = np.zeros_like(sizes)
        strides = np.ones_like(sizes)
        n_used = np.ones_like(sizes)
        for feature in np.argsort(-sizes, kind="stable"):
            bundle_idx = (
                (n_used == 1) | (n_used * sizes[feature] <= CODES_PER_BUNDLE)
            ).argmax()
            bundle[feature], strides[feature] = bundle_idx, n_used[bundle_idx]
            n_used[bundle_idx] *= sizes[feature]
        return cls(sizes, bundle, strides, int(n_used.max() - 1).bit_length())

    @property
    def n_codes(self) -> int:
        """The number of distinct codes a bundle can represent."""
        return 2**self.bits

    @property
    def n_lines(self) -> int:
        """The number of bundle pairs, which is the first dimension of a block's ``codes``."""
        return int(self.bundle.max()) // 2 + 1

    def all_bins(self) -> tuple[np.ndarray, np.ndarray]:
        """Return flat arrays with the feature index and within-feature index of every bin."""
        features = np.repeat(np.arange(len(self.sizes)), self.sizes)
        return (
            features,
            np.arange(len(features)) - (self.sizes.cumsum() - self.sizes)[features],
        )

    def bins_by_code(self) -> np.ndarray:
        """Return a lookup table from (feature, bundle code) to bin index."""
        return np.arange(self.n_codes) // self.strides[:, None] % self.sizes[:, None]

    def is_above(self, codes: np.ndarray, feature: int, split_bin: int) -> np.ndarray:
        """Return a mask of the block's rows whose bin for ``feature`` is above ``split_bin``."""
        (pair, is_high), stride = divmod(self.bundle[feature], 2), int(
            self.strides[feature]
        )
        bundle_codes = (
            codes[pair] >> self.bits if is_high else codes[pair] & (self.n_codes - 1)
        )
        if 2 * (modulus := stride * int(self.sizes[feature])) <= self.n_codes:
            bundle_codes -= bundle_codes // modulus * modulus
        return bundle_codes >= (split_bin + 1) * stride


def fit_edges(
    rows: DataFrame, n_rows: int, keys: Sequence[str], max_bins: int, seed: int
) -> list[np.ndarray]:
    """Compute ascending edges for up to ``max_bins`` approximate quantile bins per feature."""
    fraction = max(EDGE_SAMPLE_ROWS, max_bins**2) / n_rows
    sample = (
        rows.filter(random_fraction(seed, "edges", *keys) < fraction)
        .select(FEATURES)
        .toArrow()
    )
    return [
        _compute_bin_edges(values, max_bins) for values in to_matrix(sample[FEATURES]).T
    ]


def binned_blocks(
    rows: DataFrame,
    edges: Sequence[np.ndarray],
    fold_col: Column,
    keys: Sequence[str],
    seed: int,
    n_partitions: int,
) -> RDD:
    """Encode all rows as an RDD of ``(codes, labels, folds, draws)`` blocks in ``n_partitions``.

    ``codes`` has shape (bundle pairs, rows). ``draws`` holds a pseudorandom number for each row,
    derived deterministically from its key.
    """
    bundles = FeatureBundles.of(edges)
    n_pairs = bundles.n_lines
    code_dtype = np.min_scalar_type(bundles.n_codes**2 - 1)

    def encode(features: pa.Array) -> pa.Array:
        codes = np.zeros((n_pairs, len(features)), code_dtype)
        columns = zip(to_matrix(features).T, edges, bundles.bundle, bundles.strides)
        for values, feature_edges, bundle, stride in columns:
            step = stride * bundles.n_codes ** (bundle % 2)
            codes[bundle // 2] += (
                np.searchsorted(feature_edges, values) * step
            ).astype(code_dtype)
        return pa.array([row.tobytes() for row in codes.T], pa.binary())

    def serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_ROWS_PER_CHUNK):
                codes, *others = chunk.columns
                buffers = [
                    b"".join(codes.to_pylist()),
                    *(c.to_numpy().tobytes() for c in others),
                ]
                yield pa.record_batch(
                    [[buffer] for buffer in buffers], batch.schema.names
                )

    def build_blocks(
        chunks: Iterator[Sequence[bytes]],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for block in batched(chunks, _CHUNKS_PER_BLOCK):
            dtypes = (code_dtype, np.bool_, np.int16, np.uint64)
            codes, *others = map(np.frombuffer, map(b"".join, zip(*block)), dtypes)
            yield codes.reshape(-1, n_pairs).T.copy(), *others

    encoded_df = rows.select(
        arrow_udf(encode, "binary")(FEATURES).alias("codes"),
        col(TARGET).cast("byte"),
        fold_col.cast("short").alias(FOLD),
        random_long(seed, "boosting", *keys).alias("draw"),
    )
    schema = ", ".join(f"{name} binary" for name in encoded_df.columns)
    chunks_df = encoded_df.repartition(n_partitions, "draw").mapInArrow(
        serialize_chunks, schema
    )
    return chunks_df.rdd.mapPartitions(build_blocks)


def _compute_bin_edges(sample: np.ndarray, max_bins: int) -> np.ndarray:
    values, counts = np.unique(sample, return_counts=True)
    split_idx = np.arange(len(values) - 1)
    if len(values) > max_bins:
        # Cap the counts so a very frequent value takes one bin and the other values share the rest.
        tail_totals = np.sort(counts).cumsum()[-max_bins:]
        cum_counts = np.minimum(
            counts, (tail_totals / np.arange(1, max_bins + 1)).min()
        ).cumsum()
        ranks = cum_counts[-1] * np.arange(1, max_bins) / max_bins
        split_idx = np.unique(
            np.interp(ranks, cum_counts[:-1], split_idx).round().astype(int)
        )
    lower = values[split_idx]
    upper = values[split_idx + 1]
    return np.fmin(lower / 2 + upper / 2, np.nextafter(upper, lower))
