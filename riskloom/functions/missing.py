"""Helpers for missing numeric values. The operators treat both null and NaN as null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from riskloom.functions.sql_text import quoted


def number_or_null(column: str) -> str:
    """Return SQL that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(double({quoted(column)}), NULL)"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.selectExpr(
        *(
            (
                f"{number_or_null(field.name)} AS {quoted(field.name)}"
                if isinstance(field.dataType, (DoubleType, FloatType))
                else quoted(field.name)
            )
            for field in df.schema
        )
    )


def drop_missing(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null or NaN in any of the numeric ``columns``."""
    names = map(quoted, columns)
    return df.filter(
        " AND ".join(f"{name} IS NOT NULL AND NOT isnan({name})" for name in names)
    )
