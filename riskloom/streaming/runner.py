"""Read Parquet tables as streaming sources and run checkpointed streaming queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskloom.sources import files
from riskloom.sources.dataset import PARQUET, require_tables
from riskloom.sources.schemas import TableSpec

# By default, Spark ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and micro-batch size settings for a streaming query.

    Without ``interval``, the query processes the available files and stops; the next run with the
    same output folder resumes from the checkpoint. With one, such as '1 minute', it keeps running.
    """

    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, input_dir: str, spec: TableSpec) -> DataFrame:
        """Read the table's existing and new files as a stream, using its declared schema."""
        path = require_tables(spark, input_dir, [spec], [PARQUET])[spec.name]
        if not files.is_directory(spark, path):
            # The file source accepts only directories and globs, so match a single file by glob.
            folder, file_name = path.rsplit("/", 1)
            path = f"{folder}/{{{file_name}}}"
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxFileAge": MAX_FILE_AGE,
        }
        return spark.readStream.schema(spec.schema).options(**options).parquet(path)

    def run(self, writer: DataStreamWriter, folder: str) -> None:
        """Run the streaming query, storing its checkpoint alongside its output in ``folder``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{folder}/progress")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


DEFAULT_STREAM_SETTINGS = StreamSettings()
