"""Many-to-one lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    NumericType,
    StringType,
    StructField,
)

from riskloom.functions.sql_text import quoted
from riskloom.workspace import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
HOT_KEY_ROWS = 1_000_000
MAX_HOT_KEYS = 100_000
SALT = "_salt"

_WORD_BYTES = 8
_ROW_OVERHEAD_BYTES = 32


class LookupTable:
    """A table with one row per key, materialized and sized once for reuse across joins.

    If it fits in ``MAX_BROADCAST_BYTES`` it is broadcast, which avoids shuffling the other side.
    Otherwise both sides are shuffled, with hot keys salted to spread them over several tasks.
    """

    def __init__(self, lookup_df: DataFrame, join_keys: Sequence[str]):
        self.table = materialize(lookup_df)
        self.keys = list(join_keys)
        self.fits_broadcast = _estimate_size_bytes(self.table) <= MAX_BROADCAST_BYTES

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the table; ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'."""
        if self.fits_broadcast:
            return df.join(broadcast(self.table), self.keys, how)
        # IDs and line numbers distinguish most rows, and the partition ID can separate duplicates.
        # Unlike a random salt, both are deterministic when a task is retried.
        bigint_cols = [
            quoted(name) for name, data_type in df.dtypes if data_type == "bigint"
        ]
        row_hash = xxhash64(spark_partition_id(), *bigint_cols)
        salted_df, salted_lookup = salt_hot_keys(
            df, self.table, self.keys, row_hash, HOT_KEY_ROWS
        )
        return salted_df.join(salted_lookup, [*self.keys, SALT], how).drop(SALT)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with one row per key, as described in :class:`LookupTable`."""
    return LookupTable(lookup_df, join_keys).join(df, how)


def salt_hot_keys(
    df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    spread: Column,
    rows_per_salt: int,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT`` to both DataFrames, limiting each salted key to about ``rows_per_salt`` rows.

    Hot-key rows in ``df`` are assigned a salt from the integer ``spread``. Matching ``other_df``
    rows are replicated for every salt, so each matching pair still joins exactly once. Only the
    ``MAX_HOT_KEYS`` hottest keys are salted, which bounds the broadcast without affecting results.
    """
    key_hash = xxhash64(*join_keys)
    hot_keys = (
        df.groupBy(key_hash.alias("_key_hash"))
        .agg(expr(f"ceil(count(*) / {rows_per_salt}) AS _salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = broadcast(materialize(hot_keys))
    n_salts = expr("coalesce(_salts, 1)")

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.withColumn("_key_hash", key_hash).join(
            hot_keys, "_key_hash", "left"
        )
        return joined_df.withColumn(SALT, salt).drop("_key_hash", "_salts")

    exploded_salts = explode(sequence(lit(0), n_salts - 1))
    return with_salt(df, pmod(spread, n_salts)), with_salt(other_df, exploded_salts)


def _estimate_size_bytes(df: DataFrame) -> int:
    fixed_bytes = _ROW_OVERHEAD_BYTES + _WORD_BYTES * len(df.schema)
    row_bytes_sql = " + ".join([f"{fixed_bytes}L", *map(_variable_size_sql, df.schema)])
    return df.selectExpr(f"coalesce(sum({row_bytes_sql}), 0)").first()[0]


def _variable_size_sql(field: StructField) -> str:
    name = quoted(field.name)
    data_type = field.dataType
    if isinstance(data_type, (NumericType, BooleanType)):
        return "0"
    if isinstance(data_type, StringType):
        return f"coalesce(octet_length({name}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"coalesce({_WORD_BYTES}L * array_size({name}), 0)"
    return f"octet_length(to_json(struct({name})))"
