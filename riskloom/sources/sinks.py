"""Parquet sinks. Each write overwrites any existing output at the same path."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.workspace import map_concurrently


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and return the written table."""
    df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the DataFrames concurrently to ``folder/<name>`` and return the written tables."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = map_concurrently(
        spark, lambda name: write_table(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, written_dfs))


def create_parameter_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of fitted parameters via Arrow, so it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_parameters(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, path: str
) -> None:
    """Write one row of fitted parameters per feature, recording the row order in ``position``."""
    indexed_rows = [(position, *row) for position, row in enumerate(rows)]
    write_table(
        create_parameter_df(spark, indexed_rows, f"position int, {schema}").coalesce(1),
        path,
    )


def read_parameters(spark: SparkSession, path: str) -> list[tuple]:
    """Read the rows saved by :func:`write_parameters` in their original order."""
    return [tuple(row)[1:] for row in sorted(spark.read.parquet(path).collect())]
