"""Exact quantiles without a full sort or holding a group's values in memory.

Spark's ``median`` and ``percentile`` collect all distinct values of a group in a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.sql_text import double_literal
from riskloom.operators.lookup import join_lookup
from riskloom.operators.ordering import with_running_totals

# A band is a histogram bucket of values that are equal when rounded to this many significant bits.
# With 8 bits it is under 1% wide, and about half a million bands cover all doubles.
BAND_BITS = 8
FINE_BAND_BITS = 12


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with the named quantiles of ``value``, ignoring nulls.

    Quantile q is interpolated linearly at 0-based position q * (n - 1).
    """
    return order_statistics(
        df,
        group_cols,
        {name: _quantile_position_sql(q) for name, q in quantiles.items()},
    )


def order_statistics(
    df: DataFrame, group_cols: Sequence[str], positions: Mapping[str, str]
) -> DataFrame:
    """Return the values at the named positions among each group's sorted non-null values.

    Positions are SQL expressions over ``n_group``. The first pass counts values per band to find
    the bands containing those positions. The second pass sorts only the distinct values in those
    bands. The sort is distributed, so it also handles data skewed into a single band.
    """
    banded_df = _with_value_band(df, group_cols, BAND_BITS)
    band_keys = [*group_cols, "band"]
    target_bands = _find_quantile_bands(
        banded_df, group_cols, positions.values()
    ).select(*band_keys, "n_below", "n_group")
    candidates = (
        join_lookup(banded_df, target_bands, band_keys)
        .groupBy(*target_bands.columns, "value")
        .agg(expr("count(*) AS n"))
    )
    ranked_df = with_running_totals(candidates, band_keys, "value", ["n"])
    aggregates = [
        expr(f"{_interpolate_sql(position)} AS {name}")
        for name, position in positions.items()
    ]
    return ranked_df.groupBy(*group_cols).agg(*aggregates)


def near_medians(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Approximate each group's median in a single pass.

    Returns ``n_values``, ``near_median`` and a ``rank_error`` bound. ``near_median`` is the minimum
    of the band containing the median. At most half of the values are smaller, and at most half
    plus ``rank_error`` are larger.
    """
    bands = _find_quantile_bands(
        _with_value_band(df, group_cols, FINE_BAND_BITS),
        group_cols,
        [_quantile_position_sql(0.5)],
    )
    return bands.filter(f"n_below <= {_quantile_position_sql(0.5)}").selectExpr(
        *group_cols,
        "n_group AS n_values",
        "lowest AS near_median",
        "greatest(n_group / 2 - n_below - IF(lowest = highest, n, 1), 0) AS rank_error",
    )


def _with_value_band(df: DataFrame, group_cols: Sequence[str], bits: int) -> DataFrame:
    """Bucket non-null values by rounding them to ``bits`` significant bits.

    Uses Veltkamp splitting, which avoids computing a logarithm.
    """
    clamped = "least(greatest(value, -1e290D), 1e290D)"
    scaled = f"({clamped} * {2 ** (53 - bits) + 1}D)"
    non_null_df = df.filter("value IS NOT NULL")
    return non_null_df.selectExpr(
        *group_cols, "value", f"{scaled} - ({scaled} - {clamped}) AS band"
    )


def _quantile_position_sql(quantile: float) -> str:
    return f"({double_literal(quantile)} * (n_group - 1))"


def _find_quantile_bands(
    banded_df: DataFrame, group_cols: Sequence[str], positions: Iterable[str]
) -> DataFrame:
    """Return the bands containing the given positions, each with the count of values below it."""
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"
    contains_position = " OR ".join(
        f"n_below <= ceil({position}) AND floor({position}) < n_below + n"
        for position in positions
    )
    return (
        banded_df.groupBy(*group_cols, "band")
        .agg(
            *map(
                expr, ["count(*) AS n", "min(value) AS lowest", "max(value) AS highest"]
            )
        )
        .selectExpr(
            "*",
            f"sum(n) OVER ({partition_clause} ORDER BY band) - n AS n_below",
            f"sum(n) OVER ({partition_clause}) AS n_group",
        )
        .filter(contains_position)
    )


def _interpolate_sql(position: str) -> str:
    lower = f"min(IF(n_below + running_n > floor({position}), value, NULL))"
    upper = f"min(IF(n_below + running_n > ceil({position}), value, NULL))"
    weight = f"min({position} - floor({position}))"
    return (
        f"IF({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )
