"""File-stream sources and the micro-batch runner shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_path(path: str) -> str:
    """A glob that matches exactly this path.

    A file stream needs a folder or a glob; written this way, a table stored
    as a single file and a table stored as a folder of part files both stream.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def run_until_caught_up(frame: DataFrame, checkpoint: str,
                        handle_batch: Callable[[DataFrame, int], None],
                        output_mode: str = "update") -> None:
    """Process everything available now, in micro-batches, then stop.

    Progress is recorded in ``checkpoint``; a later call with the same
    checkpoint resumes after the last completed batch.
    """
    query = (frame.writeStream.outputMode(output_mode)
             .foreachBatch(handle_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
