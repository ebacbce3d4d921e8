"""Read and write typed CSV tables. A path is a file or a directory of parts with the same header."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from riskloom.columns import ROW_NUMBER
from riskloom.functions import csv_text
from riskloom.functions.sql_text import array_of, quoted, string_literal
from riskloom.functions.type_inference import infer_column_type, infer_value_kind
from riskloom.operators.lookup import join_lookup
from riskloom.operators.ordering import with_rank
from riskloom.sources.csv_records import (
    DIALECT,
    LOCATION_COLUMNS,
    ROW_INDEX_BITS,
    read_header,
    read_records,
)
from riskloom.sources.schemas import TableSpec
from riskloom.workspace import materialize_as_parquet

# Generated code for this many columns stays below the JVM's 8,000-byte JIT limit per method.
MAX_NARROW_TABLE_COLUMNS = 10


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV part files, each with a header. Nulls become empty fields."""
    df.write.options(**DIALECT).csv(path, mode="overwrite", header=True)


def write_predictions(scores: DataFrame, output_dir: str) -> DataFrame:
    """Write a wide score table to ``predictions`` in ``output_dir`` and read it back."""
    path = f"{output_dir}/predictions"
    write_csv(scores, path)
    return scores.sparkSession.read.csv(path, scores.schema, header=True)


def read_csv_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a typed table, lowercasing column names and converting missing-value tokens to null.

    Columns declared in ``spec`` use its types; other types are inferred from all values. To avoid
    silent data loss, the read fails on text in a numeric column or a record with more fields than
    the header. If ``row_no`` is required but missing, it is derived from the file order.
    """
    header = read_header(spark, path)
    if not header:
        raise ValueError(f"{path} has no header")
    records = read_records(spark, path, header)
    names = records.columns[: len(header)]
    types = (
        _infer_types(records, [name for name in names if name not in spec.types])
        | spec.types
    )
    typed_df = _cast_columns(records, {name: types[name] for name in names}, path)
    if ROW_NUMBER in spec.required and ROW_NUMBER not in names:
        return _with_file_order(typed_df, names)
    return typed_df.drop(*LOCATION_COLUMNS)


def _field_array_sql(names: Sequence[str]) -> str:
    """Build SQL for an array of the named fields, with missing-value tokens converted to null."""
    return f"transform({array_of(map(quoted, names))}, field -> {csv_text.value_or_null('field')})"


def _infer_types(records: DataFrame, names: Sequence[str]) -> dict[str, str]:
    if not names:
        return {}
    values_df = records.selectExpr(
        f"posexplode({_field_array_sql(names)}) AS (position, value)"
    )
    type_expr = infer_column_type(
        f"max({infer_value_kind('value')})", "count(value)", "count(*)"
    )
    type_by_position = dict(
        values_df.groupBy("position").agg(expr(type_expr)).collect()
    )
    return {
        name: type_by_position.get(position, "string")
        for position, name in enumerate(names)
    }


def _cast_columns(records: DataFrame, types: Mapping[str, str], path: str) -> DataFrame:
    """Cast columns individually for narrow tables, or as one array per type for wide tables.

    Spark interprets higher-order array functions, which is slower. For a wide table, however, one
    expression per column would generate a method too large for the JVM to JIT-compile.
    """
    if len(types) <= MAX_NARROW_TABLE_COLUMNS:
        string_exprs = (
            f"{csv_text.value_or_null(quoted(name))} AS {quoted(name)}"
            for name in types
        )
        column_exprs = (
            f"{_cast_field_sql(quoted(name), dtype, _cast_error_prefix(name, dtype, path))} AS {quoted(name)}"
            for name, dtype in types.items()
        )
        return records.selectExpr(*string_exprs, *LOCATION_COLUMNS).selectExpr(
            *column_exprs, *LOCATION_COLUMNS
        )
    names_by_type = {}
    for name, data_type in types.items():
        names_by_type.setdefault(data_type, []).append(name)
    array_exprs = (
        f"{_cast_array_sql(names, dtype, path)} AS _{dtype}"
        for dtype, names in names_by_type.items()
    )
    column_exprs = (
        f"_{dtype}[{names_by_type[dtype].index(n)}] AS {quoted(n)}"
        for n, dtype in types.items()
    )
    return records.selectExpr(*array_exprs, *LOCATION_COLUMNS).selectExpr(
        *column_exprs, *LOCATION_COLUMNS
    )


def _cast_array_sql(names: Sequence[str], data_type: str, path: str) -> str:
    if data_type == "string":
        return _field_array_sql(names)
    error_prefixes = array_of(
        _cast_error_prefix(name, data_type, path) for name in names
    )
    value_expr = _cast_field_sql("text", data_type, f"{error_prefixes}[i]")
    return f"transform({_field_array_sql(names)}, (text, i) -> {value_expr})"


def _cast_field_sql(field_expr: str, data_type: str, error_prefix: str) -> str:
    """Build SQL that casts ``field_expr`` to ``data_type`` or raises with ``error_prefix``."""
    if data_type == "string":
        return field_expr
    if data_type == "double":
        cast_exprs = [csv_text.as_number(field_expr)]
    else:
        # Integer columns with missing values are often exported as floats, e.g. 3.0.
        candidates = (field_expr, rf"regexp_replace({field_expr}, r'\.0* *\z', '')")
        cast_exprs = [
            f"try_cast({candidate} AS {data_type})" for candidate in candidates
        ]
    value_expr = f"coalesce({', '.join(cast_exprs)}, raise_error({error_prefix} || {field_expr}))"
    return f"IF({field_expr} IS NULL, NULL, {value_expr})"


def _cast_error_prefix(name: str, data_type: str, path: str) -> str:
    return string_literal(f"Column {name} of {path} must be {data_type}, but holds: ")


def _with_file_order(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a unique ``row_no`` ordered by file name and then position within the file.

    Only the file splits are ranked, which avoids sorting the rows. The high bits hold the split's
    rank and the low bits the row's position in the split, so the numbers are not consecutive.
    """
    records = materialize_as_parquet(records, "csv-rows")
    splits = records.selectExpr("0 AS _table", "_file", "_offset").distinct()
    ranked_splits = with_rank(splits, ["_table"], struct("_file", "_offset"), "_split")
    return join_lookup(records, ranked_splits, ["_file", "_offset"]).selectExpr(
        f"shiftleft(_split, {ROW_INDEX_BITS}) + _place AS {ROW_NUMBER}",
        *map(quoted, names),
    )
