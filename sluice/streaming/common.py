"""Shared pieces of the streaming jobs: landing-folder sources and idempotent batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def landing_stream(
    spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files landing in a folder, read as a stream (oldest files first)."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_files(folder: str, name: str) -> str:
    """The source of a stream over a table, be it one file or a folder of files.

    Streams take a single file only from a pattern, so this is one that the table's path alone matches.
    """
    return f"{folder}/{name}.parque[t]"


def write_batch_partition(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own partition, replacing it on a replay.

    A micro-batch that is re-run after a failure writes the same partition again,
    so the table never holds a batch twice (exactly-once on top of the checkpoint).
    """
    df.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")


def run_to_end(query: StreamingQuery) -> None:
    """Block until an available-now query has processed everything that landed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
