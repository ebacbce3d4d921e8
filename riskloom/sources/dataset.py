"""Locate and load Parquet or CSV tables from an input directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import files
from riskloom.sources.csv_files import read_csv_table
from riskloom.sources.schemas import REQUIRED_INPUTS, TableSpec
from riskloom.workspace import map_concurrently, materialize_as_parquet

PARQUET = "parquet"
CSV = "csv"
SUPPORTED_FORMATS = (PARQUET, CSV)


def find_table(
    spark: SparkSession,
    input_dir: str,
    spec: TableSpec,
    formats: Sequence[str] = SUPPORTED_FORMATS,
) -> str | None:
    """Return the table's path in ``input_dir``, trying ``formats`` in order, or None if missing."""
    paths = (
        f"{str(input_dir).rstrip('/')}/{name}" for name in _file_names(spec, formats)
    )
    return next((path for path in paths if files.exists(spark, path)), None)


def is_csv(path: str) -> bool:
    """Return whether a path from :func:`find_table` is in CSV format."""
    return path.endswith(f".{CSV}")


def require_tables(
    spark: SparkSession,
    input_dir: str,
    specs: Sequence[TableSpec],
    formats: Sequence[str] = SUPPORTED_FORMATS,
) -> dict[str, str]:
    """Return paths keyed by table name. Raises FileNotFoundError for the first missing table."""
    paths = {}
    for spec in specs:
        paths[spec.name] = find_table(spark, input_dir, spec, formats)
        if paths[spec.name] is None:
            expected_names = " or ".join(_file_names(spec, formats))
            raise FileNotFoundError(
                f"Input {spec.name} is absent: {input_dir} has no {expected_names}"
            )
    return paths


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a table with lowercase column names. Raises ValueError on missing required columns."""
    df = read_csv_table(spark, path, spec) if is_csv(path) else spark.read.parquet(path)
    columns = [name.lower() for name in df.columns]
    missing_columns = [name for name in spec.required if name not in columns]
    if missing_columns:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing_columns)}")
    return df if columns == df.columns else df.toDF(*columns)


def load_tables(
    spark: SparkSession, input_dir: str, specs: Sequence[TableSpec] = REQUIRED_INPUTS
) -> dict[str, DataFrame]:
    """Check that all tables exist, then return them keyed by name.

    CSV tables are parsed once and materialized as Parquet in the shared directory, since jobs scan
    their inputs repeatedly.
    """
    paths = require_tables(spark, input_dir, specs)

    def load(spec: TableSpec) -> DataFrame:
        df = read_table(spark, paths[spec.name], spec)
        return materialize_as_parquet(df, spec.name) if is_csv(paths[spec.name]) else df

    return dict(zip(paths, map_concurrently(spark, load, specs)))


def load_table(spark: SparkSession, input_dir: str, spec: TableSpec) -> DataFrame:
    """Load a single table from ``input_dir``."""
    return load_tables(spark, input_dir, [spec])[spec.name]


def _file_names(spec: TableSpec, formats: Sequence[str]) -> list[str]:
    name_by_format = {PARQUET: f"{spec.name}.{PARQUET}", CSV: spec.csv_name}
    return [name_by_format[file_format] for file_format in formats]
