"""Checkpoint and trigger configuration for streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamConfig:
    """Configuration for a single streaming query.

    Attributes:
        checkpoint_dir: Directory on shared storage, unique to this query. Restarting with it resumes the query.
        interval: Trigger interval, e.g. '30 seconds'. If unset, the query processes all available data and stops.
    """

    checkpoint_dir: str
    interval: str | None = None

    def writer(self, df: DataFrame, output_mode: str = "append") -> DataStreamWriter:
        """Return a stream writer for ``df`` with the configured trigger and checkpoint location."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.outputMode(output_mode).trigger(**trigger)
        return writer.option("checkpointLocation", str(self.checkpoint_dir))

    def start(
        self,
        df: DataFrame,
        on_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``on_batch`` with each micro-batch of ``df`` and its zero-based batch ID."""
        return self.writer(df, output_mode).foreachBatch(on_batch).start()
