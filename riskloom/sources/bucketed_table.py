"""Hash-bucketed table storage that supports key lookups without a full scan."""

from __future__ import annotations

import json
import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.types import StructType

from riskloom.operators.lookup import LookupTable
from riskloom.sources import files
from riskloom.workspace import materialize_as_parquet

ROWS_PER_BUCKET = 200_000
# Caps the number of partition directories. Beyond this limit, buckets grow larger instead.
MAX_BUCKETS = 2**15

_BUCKET = "bucket"


class BucketedTable:
    """A Parquet table hash-partitioned by key, with a bucket count that scales with row count."""

    def __init__(self, spark: SparkSession, path: str):
        """Open a table committed by :meth:`write`."""
        layout = json.loads(files.read_metadata_file(spark, f"{path}/_layout"))
        self.key = layout["key"]
        self._n_buckets = layout["n_buckets"]
        schema = StructType.fromJson(layout["schema"])
        self._rows = spark.read.schema(schema).parquet(f"{path}/{layout['folder']}")

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a committed table exists at ``path``."""
        return files.exists(spark, f"{path}/_layout")

    @staticmethod
    def write(df: DataFrame, key: str, path: str) -> None:
        """Write ``df`` bucketed by ``key``, which must be a bigint column."""
        df = materialize_as_parquet(df, "unbucketed")
        n_buckets = min(max(math.ceil(df.count() / ROWS_PER_BUCKET), 1), MAX_BUCKETS)
        bucketed = df.withColumn(_BUCKET, _bucket_id(key, n_buckets))
        clustered = bucketed.repartitionById(n_buckets, _BUCKET).sortWithinPartitions(
            _BUCKET, key
        )
        # Use a new directory, since an interrupted write may have left partial output.
        data_dir = uuid.uuid4().hex
        schema = bucketed.schema.jsonValue()
        clustered.write.parquet(f"{path}/{data_dir}", partitionBy=_BUCKET)
        layout = {
            "folder": data_dir,
            "key": key,
            "n_buckets": n_buckets,
            "schema": schema,
        }
        files.create_note(df.sparkSession, f"{path}/_layout", json.dumps(layout))

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._rows.drop(_BUCKET)

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``keys_df``, scanning only the matching buckets."""
        lookup = LookupTable(keys_df.select(self.key).distinct(), [self.key])
        buckets = (
            lookup.table.select(_bucket_id(self.key, self._n_buckets))
            .distinct()
            .collect()
        )
        pruned_df = self._rows.filter(
            col(_BUCKET).isin([bucket for (bucket,) in buckets])
        )
        return lookup.join(pruned_df.drop(_BUCKET), "left_semi")


def _bucket_id(key: str, n_buckets: int) -> Column:
    return pmod(xxhash64(col(key).cast("bigint")), n_buckets).cast("int")
