"""Prepare DataFrames with a ``features`` array column for Spark ML."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.columns import FEATURES
from riskloom.operators.splitting import class_counts, stratified_sample
from riskloom.workspace import materialize

VECTOR = "_vector"


@dataclass(frozen=True)
class FitLimits:
    """Limits on training cost. Scoring always covers every row.

    A boosted model trains on all labelled rows unless ``max_fit_rows`` is set. The stacked
    forest, whose unpruned trees grow with the data, trains on at most ``max_forest_rows``.
    Larger tables are reduced by seeded stratified sampling, which preserves the default rate.

    Spark ML samples rows and bin edges per partition, and ``rows_per_task`` sets the partition
    size. The fitted model therefore depends on that limit, but not on the cluster size.
    ``concurrent_fits`` does not affect results; each running fit caches a copy of its data.
    """

    max_fit_rows: int | None = None
    max_forest_rows: int = 50_000
    rows_per_task: int = 25_000
    concurrent_fits: int = 12

    def __post_init__(self) -> None:
        if any(limit is not None and limit < 1 for limit in vars(self).values()):
            raise ValueError(f"Every limit must be at least 1, got {self}")


DEFAULT_FIT_LIMITS = FitLimits()


def build_training_vectors(
    df: DataFrame, keys: Sequence[str], max_rows: int, rows_per_task: int, seed: int
) -> DataFrame:
    """Sample, repartition and materialize up to ``max_rows`` vectors for iterative tree training.

    Sampling and partitioning depend only on ``keys`` and the arguments, so a fit is reproducible
    across reruns, clusters and executor failures.
    """
    counts = class_counts(df)
    n = min(sum(counts.values()), max_rows)
    if n == 0:
        raise ValueError("There are no rows to train on")
    sample = stratified_sample(df, counts, n, seed, keys)
    partitioned = sample.repartition(
        math.ceil(n / rows_per_task), *keys
    ).sortWithinPartitions(*keys)
    return materialize(with_feature_vector(partitioned).drop(FEATURES))


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add the ``features`` array as the vector column that the classifiers read."""
    return df.withColumn(VECTOR, array_to_vector(col(FEATURES)))
