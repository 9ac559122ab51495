"""Ingest log lines into an event table and quarantine rejected lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cheatsift.operators.catalog import Catalog
from cheatsift.operators.parsing import (
    EVENT,
    EVENT_FIELDS,
    classify_lines,
    get_rejected_lines,
)
from cheatsift.streaming.base import StreamingJob

_SCHEMA = (
    "line_id bigint, server string, player string, op string, ms bigint, line string, "
    "outcome string, d string"
)


class LogIngest(StreamingJob):
    """Appends events, partitioned by date, and quarantined lines, partitioned by reason.

    Events go to ``lines/outcome=event/d=<date>``, rejects to ``lines/outcome=<reason>``. Both are
    partitions of one file sink, so each line is parsed once and a batch commits to both atomically.
    The job is stateless and needs no shuffle.
    """

    def __init__(self, spark: SparkSession, out_dir: str, catalog: Catalog) -> None:
        super().__init__(spark, out_dir)
        self._catalog = catalog
        self._path = f"{out_dir}/lines"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        classified = classify_lines(
            stream.select("line_id", "server", "line"), self._catalog
        )
        output_df = classified.withColumn(
            "line", F.when(F.col("outcome") != EVENT, F.col("line"))
        )
        stream_writer = output_df.writeStream.format("parquet").option(
            "path", self._path
        )
        return stream_writer.partitionBy("outcome", "d")

    def events(self) -> DataFrame:
        """Read the ingested events."""
        events = self._stored().where(F.col("outcome") == EVENT)
        return events.select("line_id", "server", *EVENT_FIELDS)

    def quarantine(self) -> DataFrame:
        """Read the rejected lines with their rejection ``reason``."""
        return get_rejected_lines(self._stored())

    def read(self) -> DataFrame:
        """Read each line's ``outcome``, with its event fields if it produced an event."""
        return self._stored().select("line_id", "outcome", *EVENT_FIELDS)

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(self._path)
