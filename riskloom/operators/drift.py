"""Feature drift between the training data and new applicants.

Drift is measured by the population stability index (PSI), with bins fitted on the labelled rows.
Both tables are pre-aggregated to counts per bin before any shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, greatest, isnull, lit, size

from riskloom.functions.sql_text import array_of, quoted, string_literal
from riskloom.operators.frames import (
    CATEGORICAL,
    NUMERIC,
    feature_names,
    unpivot_features,
    union_all,
)
from riskloom.operators.quantiles import order_statistics
from riskloom.workspace import run_concurrently

BINS = 10
# A category gets its own bin if it appears in at least one in this many labelled rows.
RARE_CATEGORY_DIVISOR = 100
# Lower bound on bin fractions, so that an empty bin does not make the PSI infinite.
MIN_BIN_FRACTION = 1e-4
# Relative tolerance at bin edges, so that rounding errors in means do not change a row's bin.
BIN_EDGE_TOLERANCE = 1e-9

_COUNTS = ("count_if(NOT _is_new) AS n_train", "count_if(_is_new) AS n_test")


def feature_drift(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return each feature's ``psi``, missing rates and count of rows with unseen categories.

    Missing values form one bin. Numeric features are binned by the deciles of ``train_df``, and
    categories that are rare in it share a bin. The result is empty if either input is empty.
    """
    combined_df = union_all(
        [
            train_df.withColumn("_is_new", lit(False)),
            test_df.withColumn("_is_new", lit(True)),
        ]
    )
    n_train, n_test, numeric_bins = run_concurrently(
        train_df.sparkSession,
        train_df.count,
        test_df.count,
        lambda: _numeric_bin_counts(
            train_df, combined_df, feature_names(train_df, NUMERIC)
        ),
    )
    bins = numeric_bins
    if categorical_cols := feature_names(train_df, CATEGORICAL):
        bins = bins.unionByName(
            _categorical_bin_counts(combined_df, categorical_cols, n_train)
        )
    expected, actual = (
        f"greatest({col}, {MIN_BIN_FRACTION}D)" for col in ("of_train", "of_test")
    )
    return (
        bins.filter(lit(n_train > 0 and n_test > 0))
        .selectExpr(
            "*", f"n_train / {n_train} AS of_train", f"n_test / {n_test} AS of_test"
        )
        .groupBy("feature")
        .agg(
            expr(f"sum(({actual} - {expected}) * ln({actual} / {expected})) AS psi"),
            expr("sum(IF(is_missing, of_train, 0)) AS missing_share_train"),
            expr("sum(IF(is_missing, of_test, 0)) AS missing_share_test"),
            expr("sum(n_unseen) AS n_unseen"),
        )
    )


def _numeric_bin_counts(
    train_df: DataFrame, combined_df: DataFrame, names: Sequence[str]
) -> DataFrame:
    ranks = {f"cut{k}": f"(({k} * n_group - 1) DIV {BINS})" for k in range(1, BINS)}
    deciles = order_statistics(unpivot_features(train_df, names), ["position"], ranks)
    edges_by_position = {position: edges for position, *edges in deciles.collect()}
    edges_json = json.dumps(
        [edges_by_position.get(position, []) for position in range(len(names))]
    )
    bin_edges = from_json(lit(edges_json), "array<array<double>>")[F.col("position")]

    def exceeds_edge(edge: Column) -> Column:
        return F.col("value") - edge > BIN_EDGE_TOLERANCE * greatest(
            F.abs(edge), lit(1)
        )

    bin_index = size(F.filter(bin_edges, exceeds_edge))
    return (
        unpivot_features(combined_df, names, keep=["_is_new"])
        .groupBy("position", isnull("value").alias("is_missing"), bin_index)
        .agg(*map(expr, _COUNTS))
        .selectExpr(
            f"{array_of(map(string_literal, names))}[position] AS feature",
            "is_missing",
            "n_train",
            "n_test",
            "0L AS n_unseen",
        )
    )


def _categorical_bin_counts(
    combined_df: DataFrame, names: Sequence[str], n_train: int
) -> DataFrame:
    pairs_sql = array_of(
        f"struct({string_literal(name)} AS feature, {quoted(name)} AS category)"
        for name in names
    )
    bin_sql = (
        f"IF(n_train * {RARE_CATEGORY_DIVISOR} >= {n_train}, category, NULL) AS own_bin"
    )
    return (
        combined_df.selectExpr("_is_new", f"inline({pairs_sql})")
        .groupBy("feature", "category")
        .agg(*map(expr, _COUNTS))
        .groupBy("feature", isnull("category").alias("is_missing"), expr(bin_sql))
        .agg(
            expr("sum(n_train) AS n_train"),
            expr("sum(n_test) AS n_test"),
            expr(
                "sum(IF(n_train = 0 AND category IS NOT NULL, n_test, 0)) AS n_unseen"
            ),
        )
        .drop("own_bin")
    )
