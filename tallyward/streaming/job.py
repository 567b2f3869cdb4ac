"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyward.sources.files import join_path


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one ``target`` folder."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations. By default, return the single input unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows. The same batch is retried after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", join_path(self.target, "_checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the stored result."""
        self.start(*streams).awaitTermination()
        return self.read()
