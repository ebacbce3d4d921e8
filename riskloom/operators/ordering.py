"""Running totals and ranks over groups that are too large for one task.

A window partitioned by model or feature would sort each whole group in a single task. Instead,
sampled boundaries split the rows into range buckets, a window runs within each bucket, and the
totals of the preceding buckets are added as an offset. The rows are shuffled once, for that window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from riskloom.functions.draws import DEFAULT_SEED, random_fraction
from riskloom.workspace import materialize

ROWS_PER_SLICE = 200_000
# At this limit buckets grow in size instead of number, which bounds the sample and boundary list.
MAX_RANGE_BUCKETS = 2**15

RANGE_BUCKET = "_slice"

_SAMPLE_ROWS_PER_BUCKET = 16


def with_range_buckets(
    df: DataFrame, keys: Sequence[Column | str], min_buckets: int = 1
) -> DataFrame:
    """Materialize ``df`` and add ``RANGE_BUCKET``, a bucket ID that is non-decreasing in key order.

    ``min_buckets`` spreads even a moderate number of rows over about that many buckets.
    """
    input_df = materialize(df)
    n_rows = input_df.count()
    n_buckets = min(
        max(math.ceil(n_rows / ROWS_PER_SLICE), min_buckets), MAX_RANGE_BUCKETS, n_rows
    )
    if n_buckets <= 1:
        return input_df.withColumn(RANGE_BUCKET, lit(0))

    columns = (col(key) if isinstance(key, str) else key for key in keys)
    key = struct(*(column.alias(f"key{i}") for i, column in enumerate(columns)))
    keys_df = input_df.select(key.alias("key"))
    fraction = _SAMPLE_ROWS_PER_BUCKET * n_buckets / n_rows
    step = min(_SAMPLE_ROWS_PER_BUCKET, math.ceil(n_rows / n_buckets))
    [bounds_json] = (
        keys_df.filter(random_fraction(DEFAULT_SEED, "slices", "key") < fraction)
        .selectExpr(
            f"to_json(filter(sort_array(collect_set(key)), (k, i) -> i % {step} = 0))"
        )
        .first()
    )
    bounds = sort_array(
        from_json(lit(bounds_json), ArrayType(keys_df.schema["key"].dataType))
    )

    def binary_search_step(index: Column, stride: Column) -> Column:
        return when(get(bounds, index + stride - 1) <= key, index + stride).otherwise(
            index
        )

    strides = [2**power for power in range(n_buckets.bit_length(), -1, -1)]
    return input_df.withColumn(
        RANGE_BUCKET, aggregate(lit(strides), lit(0), binary_search_step)
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Column | str,
    sum_cols: Sequence[str],
    min_buckets: int = 1,
) -> DataFrame:
    """Add ``running_<col>`` (up to and including the row) and ``total_<col>`` sums per group.

    Rows are sorted by ascending ``order``; ties are ordered arbitrarily but stay within one task.
    ``group_cols`` must not contain nulls. Aggregating by ``order`` first removes all ties.
    """
    bucketed_df = with_range_buckets(df, [*group_cols, order], min_buckets)
    group_window = Window.partitionBy(*group_cols)
    offset_window = group_window.orderBy(RANGE_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        bucketed_df.groupBy(*group_cols, RANGE_BUCKET)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *group_cols,
            RANGE_BUCKET,
            *(
                F.sum(name).over(offset_window).alias(f"_before_{name}")
                for name in sum_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in sum_cols
            ),
        )
    )
    bucket_window = (
        Window.partitionBy(*group_cols, RANGE_BUCKET)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": F.sum(name).over(bucket_window)
        + expr(f"coalesce(_before_{name}, 0)")
        for name in sum_cols
    }
    return (
        bucketed_df.join(offsets_df, [*group_cols, RANGE_BUCKET])
        .withColumns(running_totals)
        .drop(RANGE_BUCKET, *(f"_before_{name}" for name in sum_cols))
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Column | str,
    rank_col: str,
    min_buckets: int = 1,
) -> DataFrame:
    """Number the rows of each group from 0, in the order of :func:`with_running_totals`."""
    ones_df = df.withColumn("_one", lit(1))
    cumulative_df = with_running_totals(
        ones_df, group_cols, order, ["_one"], min_buckets
    )
    ranked_df = cumulative_df.withColumn(rank_col, expr("running__one - 1"))
    return ranked_df.drop("_one", "running__one", "total__one")
