"""Append-only, merge-on-read storage for incrementally loaded aggregates."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import files
from riskloom.sources.sinks import write_table

PARTS_PER_COMPACTION = 8


class LogStructuredTable:
    """A table with one current row per key and a write cost proportional to the size of each load.

    Each load is written as a new part and committed by a manifest that lists the active parts.
    Files are immutable, so readers see a consistent snapshot and an interrupted write needs no
    recovery. Size-tiered compaction merges parts once ``PARTS_PER_COMPACTION`` are of similar size,
    which keeps the part count low and avoids rewriting a large part for a small load.
    Parts not listed in the latest manifest may be expired. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge: Callable[[DataFrame], DataFrame] | None,
    ):
        """``merge`` reduces the rows to one per key. If None, each load overwrites the table."""
        self._spark = spark
        self._folder = folder
        self._merge = merge
        manifests = sorted(files.list_metadata_files(spark, f"{folder}/loads"))
        self._applied = {manifest.partition("-")[2] for manifest in manifests}
        latest_manifest = (
            files.read_metadata_file(spark, f"{folder}/loads/{manifests[-1]}")
            if manifests
            else "{}"
        )
        self._part_sizes: dict[str, int] = json.loads(latest_manifest)

    def read(self, otherwise: DataFrame | None = None) -> DataFrame:
        """Return the current snapshot, or ``otherwise`` if nothing has been loaded yet."""
        if self._part_sizes:
            return self._merged(list(self._part_sizes))
        if otherwise is None:
            raise FileNotFoundError(f"Nothing has been loaded into {self._folder}")
        return otherwise

    def add(self, load_id: int, aggregates: DataFrame) -> None:
        """Commit a load with one row per key. Idempotent for a given ``load_id``."""
        if str(load_id) in self._applied:
            return
        parts = (self._part_sizes if self._merge else {}) | self._write(aggregates)
        while len(tier_parts := _largest_tier(parts)) >= PARTS_PER_COMPACTION:
            remaining_parts = {
                part: size for part, size in parts.items() if part not in tier_parts
            }
            parts = remaining_parts | self._write(self._merged(tier_parts))
        manifest_path = f"{self._folder}/loads/{len(self._applied):012}-{load_id}"
        files.create_note(self._spark, manifest_path, json.dumps(parts))
        self._applied.add(str(load_id))
        self._part_sizes = parts

    def _write(self, df: DataFrame) -> dict[str, int]:
        part = uuid.uuid4().hex
        return {part: write_table(df, f"{self._folder}/parts/{part}").count()}

    def _merged(self, parts: list[str]) -> DataFrame:
        df = self._spark.read.parquet(
            *(f"{self._folder}/parts/{part}" for part in parts)
        )
        return self._merge(df) if len(parts) > 1 else df


def _largest_tier(part_sizes: dict[str, int]) -> list[str]:
    """Return the size tier with the most parts.

    Parts are tiered by row count, with boundaries at powers of ``PARTS_PER_COMPACTION``.
    """
    tiers = {}
    for part, size in part_sizes.items():
        tiers.setdefault(int(math.log(size + 1, PARTS_PER_COMPACTION)), []).append(part)
    return max(tiers.values(), key=len)
