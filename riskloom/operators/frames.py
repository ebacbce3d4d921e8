"""Reshaping helpers for DataFrames and their feature columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, NumericType, StringType

from riskloom.columns import APPLICANT_ID, FEATURES, TARGET
from riskloom.functions.missing import number_or_null
from riskloom.functions.sql_text import array_of, quoted

NUMERIC = "numeric"
CATEGORICAL = "categorical"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Apply :func:`union_all`, with each DataFrame's name in a leading ``source_col`` column."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def infer_feature_types(df: DataFrame) -> dict[str, str]:
    """Classify every column except the key and label as numeric or categorical, in schema order."""
    feature_types = {}
    for field in df.schema:
        if field.name in (APPLICANT_ID, TARGET):
            continue
        if not isinstance(field.dataType, (StringType, NumericType, BooleanType)):
            type_name = field.dataType.simpleString()
            raise TypeError(
                f"Feature {field.name} is {type_name}; it must be a number or a string"
            )
        feature_types[field.name] = (
            CATEGORICAL if isinstance(field.dataType, StringType) else NUMERIC
        )
    return feature_types


def feature_names(df: DataFrame, feature_type: str | None = None) -> list[str]:
    """Return the feature column names in order, optionally filtered by ``feature_type``."""
    return [
        name
        for name, inferred in infer_feature_types(df).items()
        if feature_type in (None, inferred)
    ]


def key_and_label_columns(df: DataFrame) -> list[str]:
    """Return the names of the key and label columns that are present in ``df``."""
    return [name for name in (APPLICANT_ID, TARGET) if name in df.columns]


def feature_array_sql(names: Sequence[str]) -> str:
    """Build SQL that packs numeric columns into an array of doubles, with null for missing values."""
    # Checking each column on its own would generate a method too long for the JVM to compile.
    return f"transform({_double_array_sql(names)}, x -> {number_or_null('x')})"


def pack_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the key, any label, and the named numeric columns as a ``features`` array."""
    return df.selectExpr(
        *key_and_label_columns(df), f"{feature_array_sql(names)} AS {FEATURES}"
    )


def unpivot_features(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``(position, value)`` rows, retaining the ``keep`` columns."""
    packed_df = df.selectExpr(*keep, f"{_double_array_sql(names)} AS {FEATURES}")
    # With a plain posexplode, Spark would build every array twice: once just to check its size.
    exploded_df = packed_df.selectExpr(
        *keep, f"posexplode_outer({FEATURES}) AS (position, value)"
    )
    # Spark uses codegen for a scalar check, but interprets one that runs over an array.
    value_sql = f"{number_or_null('value')} AS value"
    return exploded_df.filter("position IS NOT NULL").selectExpr(
        *keep, "position", value_sql
    )


def replace_columns(df: DataFrame, replacements: Mapping[str, str]) -> DataFrame:
    """Replace the named columns with SQL expressions, keeping the column order."""
    return df.selectExpr(
        *(
            (
                f"{replacements[name]} AS {quoted(name)}"
                if name in replacements
                else quoted(name)
            )
            for name in df.columns
        )
    )


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their exact names, which may contain dots or spaces."""
    return df.selectExpr(*map(quoted, names))


def _double_array_sql(names: Sequence[str]) -> str:
    return array_of(f"double({quoted(name)})" for name in names)
