"""The source protocol and shared reader helpers."""

from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillhouse.model import SourceTable


class Source(Protocol):
    def rows(self, table: SourceTable, after: datetime | None = None) -> DataFrame:
        """Return the current row for each id, optionally only where the cursor is strictly later than ``after``."""


def file_stream_reader(
    spark: SparkSession, max_bytes_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader for all new files. By default, Spark skips files over a week older than the latest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        if max_bytes_per_batch
        else reader
    )
