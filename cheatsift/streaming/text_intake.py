"""Ingest plain-text logs into event and quarantine tables, with an audit record per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cheatsift.conventions import SESSION_KEY
from cheatsift.functions.scalars import utc_date
from cheatsift.operators.catalog import Catalog
from cheatsift.operators.parsing import EVENT, classify_lines, get_rejected_lines
from cheatsift.runtime import materialize
from cheatsift.sinks.dated_table import DatePartitionedTable
from cheatsift.streaming.base import MergeJob, with_line_ids

_LINEAGE_SCHEMA = "line_id bigint, server string, file string, position bigint"
_EVENTS_SCHEMA = f"{_LINEAGE_SCHEMA}, player string, d string, op string, ms bigint"
_REJECTS_SCHEMA = f"{_LINEAGE_SCHEMA}, reason string, line string, d string"
_RECEIPTS_SCHEMA = (
    "file string, server string, d string, n_lines bigint, n_events bigint, n_rejected bigint, "
    "n_sessions bigint, first_ms bigint, last_ms bigint"
)


class TextIntake(MergeJob):
    """Appends to ``events`` by event date, and to ``rejects`` and ``receipts`` by landing date.

    Consumes the stream from :func:`cheatsift.sources.delivered.stream_delivered`. A file's audit
    record is written to ``receipts`` last, so it only appears once all of its lines are stored.
    """

    def __init__(self, spark: SparkSession, out_dir: str, catalog: Catalog) -> None:
        super().__init__(spark, out_dir)
        self._catalog = catalog
        self._events = DatePartitionedTable(spark, f"{out_dir}/events", _EVENTS_SCHEMA)
        self._rejects = DatePartitionedTable(
            spark, f"{out_dir}/rejects", _REJECTS_SCHEMA
        )
        self._receipts = DatePartitionedTable(
            spark, f"{out_dir}/receipts", _RECEIPTS_SCHEMA
        )

    def apply(self, batch_df: DataFrame, load_id: int) -> None:
        is_event = F.col("outcome") == EVENT
        classified_df = materialize(
            classify_lines(with_line_ids(batch_df, load_id), self._catalog)
            .withColumn("line", F.when(~is_event, F.col("line")))
            .withColumn("landed_d", utc_date(F.unix_millis("landed_at")))
        )
        audit_df = classified_df.groupBy("file", "server", "landed_d").agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_event).alias("n_events"),
            F.count_if(~is_event).alias("n_rejected"),
            F.count_distinct(*SESSION_KEY).alias("n_sessions"),
            F.min("ms").alias("first_ms"),
            F.max("ms").alias("last_ms"),
        )
        self._events.append(load_id, classified_df.where(is_event))
        self._rejects.append(
            load_id,
            get_rejected_lines(classified_df).withColumnRenamed("landed_d", "d"),
        )
        self._receipts.append(load_id, audit_df.withColumnRenamed("landed_d", "d"))

    def events(self) -> DataFrame:
        """Return the stored events with the ``file`` and ``position`` of each source line."""
        return self._events.read()

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their rejection ``reason``."""
        return self._rejects.read().withColumnRenamed("d", "landed_d")

    def read(self) -> DataFrame:
        """Return one audit record per file that contains at least one log record."""
        return self._receipts.read().withColumnRenamed("d", "landed_d")
