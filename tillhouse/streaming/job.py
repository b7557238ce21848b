"""Base classes for streaming jobs: query startup, checkpoint recovery and micro-batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model import SourceTable
from tillhouse.session import create_small_dataframe
from tillhouse.sources import ChangeFeed
from tillhouse.streaming.batch import MicroBatch
from tillhouse.warehouse import Table, Warehouse


class StreamJob(ABC):
    """Base class for jobs that apply a stream to ``warehouse`` tables in micro-batches.

    The checkpoint is stored in the warehouse, so a new instance on the same folder resumes where the previous
    one stopped. Any in-flight batch is replayed, so :meth:`apply` must be idempotent.
    """

    name: ClassVar[str]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def arrivals(self, max_bytes_per_batch: int | None) -> DataFrame:
        """Return the input stream."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def output(self) -> Table:
        """Return the job's output table."""

    def start(
        self,
        trigger_interval: str | None = None,
        max_bytes_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as ``"1 minute"``. By default, stop once caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.arrivals(max_bytes_per_batch)
            .writeStream.foreachBatch(self.apply)
            .option(
                "checkpointLocation",
                f"{self.warehouse.location}/checkpoints/{self.name}",
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Process all available input and return the contents of the output table."""
        self.start(max_bytes_per_batch=max_bytes_per_batch).awaitTermination()
        if not self.output().exists:
            # Spark runs no batch until a file arrives, so apply an empty batch to create the tables.
            self.apply(
                create_small_dataframe(
                    self.warehouse.spark, [], self.arrivals(None).schema.toDDL()
                ),
                None,
            )
        return self.output().read()


class FeedJob(StreamJob):
    """Base class for jobs that consume change feed ``tables``. Their streams advance together in a single query."""

    tables: ClassVar[Sequence[SourceTable]]

    def __init__(self, feed: ChangeFeed, warehouse: Warehouse):
        super().__init__(warehouse)
        self.feed = feed

    @abstractmethod
    def update(self, batch: MicroBatch, *incoming_dfs: DataFrame) -> None:
        """Apply the incoming rows, given as one DataFrame per entry in ``tables``."""

    def arrivals(self, max_bytes_per_batch: int | None) -> DataFrame:
        combined_stream, *other_streams = (
            self.feed.stream(table, max_bytes_per_batch).selectExpr(
                f"struct(*) AS {table.name}"
            )
            for table in self.tables
        )
        for stream in other_streams:
            combined_stream = combined_stream.unionByName(
                stream, allowMissingColumns=True
            )
        return combined_stream

    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        incoming_dfs = [
            batch_df.filter(f"{table.name} IS NOT NULL").select(f"{table.name}.*")
            for table in self.tables
        ]
        with MicroBatch(batch_id) as batch:
            self.update(batch, *incoming_dfs)
