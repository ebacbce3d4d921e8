"""Cluster utilities: shared storage for intermediate results, and concurrent Spark actions."""

from __future__ import annotations

import logging
import pickle
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 16

Item = TypeVar("Item")
Result = TypeVar("Result")

logger = logging.getLogger(__name__)
_checkpoint_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder. A cluster without it is
    an error, because files on one machine are lost with that machine.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
        if not folder:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder shared by the cluster"
                )
            folder = tempfile.mkdtemp(prefix="riskloom-")
        if not checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/riskloom/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, label: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in the shared folder."""
    folder = (
        str(output_dir).rstrip("/") if output_dir else make_unique_path(spark, label)
    )
    logger.info("Writing %s to %s", label, folder)
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder, so it can be reused even after executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame, label: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so reads of wide tables can prune columns."""
    spark = frame.sparkSession
    path = make_unique_path(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def kept_in_place(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` on executor disks until the block exits; lost partitions are recomputed.

    Unlike :func:`materialize`, this preserves partitioning and sort order.
    """
    cached_df = frame.persist(StorageLevel.DISK_ONLY)
    try:
        # The planner uses a cached DataFrame's partitioning only after the cache is materialized.
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, so their Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap each call separately so that it gets its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def register_module_by_value(module_name: str) -> None:
    """Register the module for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


class PrePickledFunction:
    """A function wrapper that pickles once up front to avoid reserializing for each Spark job."""

    def __init__(self, function: Callable):
        self._function = function
        self._pickled = cloudpickle.dumps(function)

    def __call__(self, *args: Any) -> Any:
        return self._function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for stages that must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
