"""Exact-size holdout splits and cross-validation folds, and class weights.

Rows are ranked by a seeded hash of their key, and a few counting passes find the hash values at
the split boundaries. Assigning a row then takes one comparison, with no sort or shuffle, and the
result does not depend on input partitioning or row order. ``randomSplit`` and ``sampleBy``
guarantee neither exact sizes nor that independence.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from riskloom.columns import APPLICANT_ID, FOLD, HOLDOUT, SET, TARGET, TRAIN
from riskloom.functions.draws import DEFAULT_SEED, random_long
from riskloom.workspace import map_concurrently

HOLDOUT_FRACTION = 0.2
FOLDS = 3

RATIO_WEIGHTS = "ratio"
BALANCED_WEIGHTS = "balanced"

# Each radix pass resolves up to 12 more bits of a boundary, so it returns at most 4,096 counts.
_RADIX_SHIFTS = (52, 40, 28, 16, 4, 0)


def class_counts(df: DataFrame) -> dict[int, int]:
    """Count the rows with label 0 and label 1. Raise ``ValueError`` for any other label."""
    label = expr(f"IF({TARGET} IN (0, 1), int({TARGET}), NULL)")
    counts = dict(df.groupBy(label).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} rows have a {TARGET} that is missing or neither 0 nor 1"
        )
    return {0: 0, 1: 0} | counts


def allocate_holdout_counts(
    counts: Mapping[int, int], fraction: float = HOLDOUT_FRACTION
) -> dict[int, int]:
    """Allocate ``ceil(fraction * n)`` rows to classes by largest remainder; ties go to label 0."""
    return _allocate_class_counts(
        counts, math.ceil(sum(counts.values()) * Fraction(str(fraction)))
    )


def stratified_sample(
    df: DataFrame, counts: Mapping[int, int], n: int, seed: int, keys: Sequence[str]
) -> DataFrame:
    """Sample exactly ``n`` rows, preserving the proportions of the given :func:`class_counts`."""
    if n >= sum(counts.values()):
        return df
    key_hash = random_long(seed, "sample", *keys)
    return df.filter(
        _stratified_sample_predicate(df, key_hash, _allocate_class_counts(counts, n))
    )


def with_holdout(
    df: DataFrame,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = (APPLICANT_ID,),
) -> DataFrame:
    """Add ``set_name`` ('train' or 'holdout'), with sizes from :func:`allocate_holdout_counts`.

    Keys must be unique.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The holdout share must lie between 0 and 1, got {fraction}")
    holdout_counts = allocate_holdout_counts(class_counts(df), fraction)
    is_holdout = _stratified_sample_predicate(
        df, random_long(seed, "holdout", *keys), holdout_counts
    )
    return df.withColumn(SET, when(is_holdout, HOLDOUT).otherwise(TRAIN))


def split_train_holdout(
    df: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Return the train and holdout sets from :func:`with_holdout` as separate DataFrames."""
    assigned_df = with_holdout(df, fraction, seed)
    return tuple(
        assigned_df.filter(f"{SET} = '{name}'").drop(SET) for name in (TRAIN, HOLDOUT)
    )


def with_folds(
    df: DataFrame,
    n_folds: int = FOLDS,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = (APPLICANT_ID,),
) -> DataFrame:
    """Add ``fold_no`` for random, unstratified folds. Earlier folds may have one extra row."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, got {n_folds}")
    key_hash = random_long(seed, "fold", *keys)
    fold_size, remainder = divmod(df.count(), n_folds)
    boundaries = accumulate(
        fold_size + (fold < remainder) for fold in range(n_folds - 1)
    )
    predicates = map_concurrently(
        df.sparkSession, lambda n: _bottom_n_predicate(df, key_hash, n), boundaries
    )
    return df.withColumn(
        FOLD, sum((~predicate).cast("int") for predicate in predicates)
    )


def class_weights(counts: Mapping[int, int], scheme: str) -> dict[int, float]:
    """Return a row weight for each label present, giving both classes the same total weight.

    'ratio' gives repaid loans weight 1; 'balanced' keeps the total weight equal to the row count.
    """
    nonzero_counts = {label: count for label, count in counts.items() if count}
    if scheme == RATIO_WEIGHTS:
        return {label: counts[0] / count for label, count in nonzero_counts.items()}
    if scheme == BALANCED_WEIGHTS:
        return {
            label: sum(counts.values()) / (2 * count)
            for label, count in nonzero_counts.items()
        }
    raise ValueError(f"Unknown class weighting {scheme!r}")


def class_weight_column(counts: Mapping[int, int], scheme: str) -> Column:
    """Return a column with each row's weight from :func:`class_weights`."""
    weights = class_weights(counts, scheme)
    return when(col(TARGET) == 1, weights.get(1, 1.0)).otherwise(weights.get(0, 1.0))


def _allocate_class_counts(
    counts: Mapping[int, int], sample_size: int
) -> dict[int, int]:
    n_rows = sum(counts.values())
    exact_quotas = {
        label: Fraction(sample_size * count, n_rows or 1)
        for label, count in counts.items()
    }
    sample_counts = {label: math.floor(quota) for label, quota in exact_quotas.items()}
    labels_by_remainder = sorted(
        exact_quotas,
        key=lambda label: (sample_counts[label] - exact_quotas[label], label),
    )
    for label in labels_by_remainder[: sample_size - sum(sample_counts.values())]:
        sample_counts[label] += 1
    return sample_counts


def _stratified_sample_predicate(
    df: DataFrame, key_hash: Column, sample_counts: Mapping[int, int]
) -> Column:
    """Build a predicate matching exactly the ``sample_counts`` lowest-hash rows of each class."""

    def build_class_predicate(label: int) -> Column:
        in_class = expr(f"{TARGET} = {label}")
        return in_class & _bottom_n_predicate(
            df.filter(in_class), key_hash, sample_counts[label]
        )

    repaid_predicate, defaulted_predicate = map_concurrently(
        df.sparkSession, build_class_predicate, sample_counts
    )
    return repaid_predicate | defaulted_predicate


def _bottom_n_predicate(df: DataFrame, key_hash: Column, n: int) -> Column:
    """Build a predicate matching exactly the ``n`` rows with the lowest ``key_hash``."""
    if n == 0:
        return lit(False)
    candidates = df.select(key_hash.alias("draw"))
    for shift in _RADIX_SHIFTS:
        prefix = f"shiftright(draw, {shift})"
        buckets = candidates.groupBy(expr(prefix)).agg(
            expr("count(*)"), expr("max(draw)")
        )
        for bucket, size, max_hash in sorted(buckets.collect()):
            if n == size:
                return key_hash <= max_hash
            if n < size:
                candidates = candidates.filter(f"{prefix} = {bucket}")
                break
            n -= size
    raise ValueError("Rows share a key, so they cannot be split at an exact count")
