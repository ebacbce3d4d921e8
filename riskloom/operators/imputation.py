"""Missing value imputation: medians for numeric features and modes for categorical features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.missing import number_or_null
from riskloom.functions.sql_text import array_of, double_literal, quoted, string_literal
from riskloom.operators.encoding import category_counts
from riskloom.operators.frames import (
    CATEGORICAL,
    NUMERIC,
    feature_names,
    infer_feature_types,
    unpivot_features,
    replace_columns,
)
from riskloom.operators.quantiles import exact_quantiles, near_medians
from riskloom.sources.sinks import create_parameter_df
from riskloom.workspace import run_concurrently

MEDIAN_RANK_TOLERANCE = 0.001


def fit_medians(frame: DataFrame, names: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each numeric column, or None if all its values are missing."""
    medians = exact_quantiles(
        unpivot_features(frame, names), ["position"], {"median": 0.5}
    )
    medians_by_position = dict(medians.collect())
    return {
        name: medians_by_position.get(position) for position, name in enumerate(names)
    }


def fit_modes(frame: DataFrame, names: Sequence[str]) -> dict[str, str | None]:
    """Return each string column's mode, or None if it is all null. Ties take the smallest value."""
    counts = category_counts(frame, names)
    modes = counts.groupBy("feature").agg(
        expr("min_by(category, struct(-n, category))")
    )
    return dict.fromkeys(names) | dict(modes.collect())


def impute_numeric(
    frame: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Cast the named columns to double and replace null and NaN with their fill values."""
    imputed_exprs = {
        name: f"coalesce({number_or_null(name)}, {double_literal(fill_value)})"
        for name, fill_value in fill_values.items()
    }
    return replace_columns(frame, imputed_exprs)


def impute_categorical(
    frame: DataFrame, fill_values: Mapping[str, str | None]
) -> DataFrame:
    """Replace nulls in the named string columns with their fill values."""
    imputed_exprs = {
        name: f"coalesce({quoted(name)}, {string_literal(fill_value)})"
        for name, fill_value in fill_values.items()
        if fill_value is not None
    }
    return replace_columns(frame, imputed_exprs)


def fill_value_report(frame: DataFrame) -> DataFrame:
    """Report each feature's position, type, missing value count and fill value."""
    spark = frame.sparkSession
    feature_types = infer_feature_types(frame)
    n_missing, medians, modes = run_concurrently(
        spark,
        lambda: _count_missing(frame, feature_types),
        lambda: fit_medians(frame, feature_names(frame, NUMERIC)),
        lambda: fit_modes(frame, feature_names(frame, CATEGORICAL)),
    )
    return create_parameter_df(
        spark,
        (
            (
                name,
                i,
                feature_type,
                n_missing.get(i, 0),
                medians.get(name),
                modes.get(name),
            )
            for i, (name, feature_type) in enumerate(feature_types.items())
        ),
        "feature string, position int, role string, n_missing bigint,"
        " median_value double, mode_value string",
    )


def approximate_medians(
    frame: DataFrame, names: Sequence[str], tolerance: float = MEDIAN_RANK_TOLERANCE
) -> DataFrame:
    """Return each column's counts and median, with a rank error of at most ``tolerance`` * n + 1.

    One pass is enough for most columns. Those whose values are too tightly clustered to meet the
    error bound fall back to the exact median.
    """
    n_rows = frame.count()
    stats = near_medians(unpivot_features(frame, names), ["position"]).collect()
    n_values = dict.fromkeys(names, 0) | {
        names[row.position]: row.n_values for row in stats
    }
    medians = {names[row.position]: row.near_median for row in stats}
    fallback_cols = [
        names[row.position]
        for row in stats
        if row.rank_error > tolerance * row.n_values + 1
    ]
    if fallback_cols:
        medians |= fit_medians(frame, fallback_cols)
    return create_parameter_df(
        frame.sparkSession,
        ((name, n, n_rows - n, medians.get(name)) for name, n in n_values.items()),
        "feature string, n_values bigint, n_missing bigint, approx_median double",
    )


def _count_missing(
    frame: DataFrame, feature_types: Mapping[str, str]
) -> dict[int, int]:
    missing_flags_sql = array_of(
        f"{number_or_null(name) if feature_type == NUMERIC else quoted(name)} IS NULL"
        for name, feature_type in feature_types.items()
    )
    exploded_df = frame.selectExpr(
        f"posexplode({missing_flags_sql}) AS (position, is_gap)"
    )
    return dict(exploded_df.filter("is_gap").groupBy("position").count().collect())
