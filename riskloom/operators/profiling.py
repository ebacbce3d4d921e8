"""Table shapes, column profiles and per-run feature counts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField

from riskloom.functions.missing import number_or_null
from riskloom.functions.sql_text import array_of, quoted
from riskloom.operators.applicants import DERIVED_FEATURES
from riskloom.operators.frames import union_with_source
from riskloom.operators.history import HISTORY_FEATURES
from riskloom.operators.selection import SELECTED_FEATURES
from riskloom.sources.sinks import create_parameter_df
from riskloom.workspace import map_concurrently

_NON_FEATURE_COLUMN_COUNT = 2
_COLUMN_TOTALS = ("n_values", "min_value", "max_value", "total_chars")


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    shapes = {
        name: df.selectExpr("count(*) AS n_rows", f"{len(df.columns)} AS n_columns")
        for name, df in tables.items()
    }
    return union_with_source(shapes, "table_name")


def feature_count_exprs(column_count_sql: str) -> dict[str, str]:
    """Build SQL expressions for a run's feature counts from the labelled table's column count.

    A null column count means there is no table to build features from, so the pre-selection
    counts are 0.
    """
    original_count = f"({column_count_sql} - {_NON_FEATURE_COLUMN_COUNT})"
    counts = {
        "main_table_original": original_count,
        "enhanced_features": len(DERIVED_FEATURES),
        "auxiliary_features": len(HISTORY_FEATURES),
        "total_before_selection": f"{original_count} + {len(DERIVED_FEATURES) + len(HISTORY_FEATURES)}",
    }
    exprs = {
        item: f"IF({column_count_sql} IS NULL, 0, {count})"
        for item, count in counts.items()
    }
    return exprs | {"selected_features": str(SELECTED_FEATURES)}


def report_rows_sql(sections: Mapping[str, Mapping[str, str]]) -> str:
    """Build SQL that yields one ``(section, item, value)`` row per SQL count expression."""
    rows = (
        f"struct('{section}' AS section, '{item}' AS item, bigint({value}) AS value)"
        for section, items in sections.items()
        for item, value in items.items()
    )
    return f"inline({array_of(rows)})"


def profile_columns(
    tables: Mapping[str, DataFrame],
    write_fn: Callable[[str, DataFrame], object] | None = None,
) -> DataFrame:
    """Profile each table's columns: row and missing counts, numeric range or total string length.

    If given, ``write_fn`` is called with each table's name and DataFrame and must write every row.
    The metrics are then observed during the write, so profiling needs no extra scan.
    """
    spark = next(iter(tables.values())).sparkSession

    def profile_table(name: str) -> DataFrame:
        df = tables[name]
        aggregates = _column_aggregates(df)
        if write_fn is None:
            return _build_profile(df, df.agg(*aggregates).first().asDict())
        observation = Observation()
        write_fn(name, df.observe(observation, *aggregates))
        return _build_profile(df, observation.get)

    profiles = dict(zip(tables, map_concurrently(spark, profile_table, tables)))
    return union_with_source(profiles, "table_name").coalesce(1)


def _column_aggregates(df: DataFrame) -> list[Column]:
    """Build aggregates for the row count and for one array per metric, with an entry per column."""

    def build_metric_exprs(field: StructField) -> tuple[str, str, str, str]:
        if isinstance(field.dataType, StringType):
            column = quoted(field.name)
            return (
                f"count({column})",
                "double(NULL)",
                "double(NULL)",
                f"sum(length({column}))",
            )
        value_sql = number_or_null(field.name)
        return (
            f"count({value_sql})",
            f"min({value_sql})",
            f"max({value_sql})",
            "bigint(NULL)",
        )

    arrays = map(array_of, zip(*map(build_metric_exprs, df.schema)))
    metric_cols = (
        expr(array).alias(name) for name, array in zip(_COLUMN_TOTALS, arrays)
    )
    return [expr("count(*) AS n_rows"), *metric_cols]


def _build_profile(df: DataFrame, metrics: Mapping[str, Any]) -> DataFrame:
    """Reshape the results of :func:`_column_aggregates` into one row per column."""
    n_rows = metrics["n_rows"]
    column_metrics = zip(df.columns, *(metrics[name] for name in _COLUMN_TOTALS))
    return create_parameter_df(
        df.sparkSession,
        (
            (name, n_rows, n_rows - n_values, *rest)
            for name, n_values, *rest in column_metrics
        ),
        "column_name string, n_rows bigint, n_missing bigint,"
        " min_value double, max_value double, total_chars bigint",
    )
