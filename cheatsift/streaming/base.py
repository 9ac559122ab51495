"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cheatsift.sources.delivered import number_records
from cheatsift.sources.files import Folder

_IDS_PER_BATCH = 2**40


class MissingCheckpointError(RuntimeError):
    """Raised when the output directory contains tables but the job's checkpoint is missing."""


def with_line_ids(batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Add the log table's columns to a raw text batch. Line IDs are stable across replays."""
    return (
        batch_df
        if "line_id" in batch_df.columns
        else number_records(batch_df, batch_id * _IDS_PER_BATCH)
    )


class StreamingJob(ABC):
    """Base class for jobs that store their outputs and checkpoint under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.spark, self.out_dir = spark, out_dir
        self.checkpoint = f"{out_dir}/checkpoints/{type(self).__name__}"

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the job's sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        If ``every`` is a trigger interval such as ``"5 minutes"``, the query runs until stopped.
        Otherwise it processes all available data and terminates.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.writer(stream)
            .trigger(**trigger)
            .start(checkpointLocation=self.checkpoint)
        )

    def run(self, stream: DataFrame, every: str | None = None) -> None:
        """Start the query and block until it terminates."""
        query = self.start(stream, every)
        try:
            query.awaitTermination()
        finally:
            query.stop()


class MergeJob(StreamingJob):
    """Base class for jobs that merge each micro-batch into stored tables."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Replaying a ``batch_id`` only completes unfinished writes."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # A new checkpoint restarts batch IDs at 0, so existing tables would skip them as replays.
        has_tables = Folder(self.spark, self.out_dir).has("*/manifests")
        if has_tables and Folder(self.spark, self.checkpoint).is_empty():
            raise MissingCheckpointError(
                f"{self.out_dir} is in use, but {self.checkpoint} is not"
            )
        return stream.writeStream.foreachBatch(self.apply)
