"""Base class for streaming jobs that run as checkpointed ``foreachBatch`` queries."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trendmill.storage.warehouse import Warehouse

DEFAULT_INTERVAL = "5 minutes"


class StreamingJob(ABC):
    """A micro-batch streaming job, checkpointed in the warehouse under its ``name``."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.warehouse = warehouse
        self.name = name

    def start(self, interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
        """Start a query that triggers every ``interval`` until it is stopped or a batch fails."""
        return self._writer().trigger(processingTime=interval).start()

    def catch_up(self) -> None:
        """Process all rows that have arrived since the last batch, then stop."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    @abstractmethod
    def _stream(self) -> DataFrame:
        """Return the source streaming DataFrame."""

    @abstractmethod
    def _take(self, batch_df: DataFrame) -> None:
        """Process a micro-batch. Failed or interrupted batches are replayed after a restart."""

    def _writer(self) -> DataStreamWriter:
        writer = self._stream().writeStream.foreachBatch(
            lambda batch_df, _batch_id: self._take(batch_df)
        )
        return writer.option("checkpointLocation", self.warehouse.checkpoint(self.name))
