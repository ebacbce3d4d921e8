"""Shared helpers for the text operators: table reads, holdout folds, sampling and row filtering.

Operators select only the specified columns, under internal aliases, so extra input columns never
collide with their output. Null text is always treated as empty.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    crc32,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from riskloom.functions.sql_text import quoted
from riskloom.llm.arrays import text_slices
from riskloom.operators.lookup import LookupTable

_SAMPLING_RESOLUTION = 2**53
_ROW_KEY = ["id_hash", "text_hash"]


@dataclass(frozen=True)
class HeldOutFold:
    """A holdout fold of the documents where ``crc32(string(id)) % folds == remainder``."""

    folds: int
    remainder: int

    def contains(self, id_column: str = "doc_id") -> Column:
        """Return whether a row is held out. Rows with a null id are never held out."""
        checksum = crc32(col(quoted(id_column)).cast("string"))
        return (checksum % self.folds).eqNullSafe(self.remainder)

    def others(self, df: DataFrame, id_column: str = "doc_id") -> DataFrame:
        """Return the training rows, which are those outside the holdout fold."""
        return df.filter(~self.contains(id_column))


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``input_dir``."""
    return spark.read.parquet(f"{str(input_dir).rstrip('/')}/{name}.parquet")


def text_or_empty(column: str) -> Column:
    """Cast ``column`` to string and replace nulls with empty strings."""
    return coalesce(col(quoted(column)).cast("string"), lit(""))


def as_long(column: str, alias: str) -> Column:
    """Cast the integer ``column`` to bigint and rename it to ``alias``."""
    return col(quoted(column)).cast("bigint").alias(alias)


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select only ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(
        as_long(id_column, "doc_id"), text_or_empty(text_column).alias("text")
    )


def text_hash(text_column: str = "text") -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return xxhash64(text_or_empty(text_column)).alias("text_hash")


def drop_rejected_rows(
    documents: DataFrame, decisions: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Drop documents rejected by ``decisions`` (``doc_id, text_hash, kept``), preserving columns.

    Decisions are matched on id (null-safe) and text, so a row is never dropped because of another
    row's text. Kept rows with the same id and text are deduplicated to the one whose JSON
    representation sorts first. Rows with no matching decision are kept.
    """
    # Hash the id to get a null-safe join key: null ids hash to the same value.
    keyed_df = documents.select(
        xxhash64(as_long(id_column, "doc_id")).alias("id_hash"),
        text_hash(text_column),
        struct("*").alias("row"),
    )
    rejected_or_duplicate_keys = LookupTable(
        decisions.groupBy(xxhash64("doc_id").alias("id_hash"), "text_hash")
        .agg(count_if("kept").alias("n_kept"))
        .filter("n_kept != 1"),
        _ROW_KEY,
    )
    unique_df = rejected_or_duplicate_keys.join(keyed_df, "left_anti").select("row.*")
    if rejected_or_duplicate_keys.table.filter("n_kept > 1").isEmpty():
        return unique_df
    dupes_df = rejected_or_duplicate_keys.join(keyed_df).filter("n_kept > 1")
    deduped_df = dupes_df.groupBy(*_ROW_KEY).agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_df.union(deduped_df.select("row.*"))


def sampling_score(seed: int) -> Column:
    """Return a deterministic score in [0, 1) derived only from ``doc_id`` and the seed."""
    return (
        pmod(xxhash64(lit(seed), "doc_id"), lit(_SAMPLING_RESOLUTION))
        / _SAMPLING_RESOLUTION
    )


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to non-null texts in slices of about 1 MB."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    return arrow_udf(apply_in_slices, return_type)
