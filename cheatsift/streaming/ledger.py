"""Session state for streaming jobs that need per-session op counts or labels."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cheatsift.conventions import ORDINARY_LABEL, PLUGIN_LABEL, SESSION_KEY
from cheatsift.functions.log_line import is_date_text
from cheatsift.operators.catalog import Catalog
from cheatsift.operators.labels import filter_valid_entries
from cheatsift.operators.parsing import parse_events
from cheatsift.operators.sessions import (
    TOTALS,
    USABLE,
    build_merge_aggregates,
    sessionize_with_counts,
    usable,
    validate_sessions,
)
from cheatsift.runtime import materialize, union_all
from cheatsift.sinks.dated_table import DatePartitionedTable, collect_distinct_dates
from cheatsift.sinks.slots import pin_slots
from cheatsift.sources.files import Folder
from cheatsift.streaming.base import MergeJob

_SCHEMA = (
    "player string, d string, n_events bigint, n_login bigint, n_logout bigint, online_s bigint, "
    "counts array<bigint>, listed boolean"
)


def union_lines_and_reports(log: DataFrame, plugin_list: DataFrame) -> DataFrame:
    """Union the two streams so that they share a checkpoint and the tables have a single writer."""
    reports = plugin_list.select(F.struct(*SESSION_KEY).alias("report"))
    return union_all([log.select("line"), reports])


def label_usable_sessions(ledger_df: DataFrame) -> DataFrame:
    """Filter ledger rows to usable sessions and add their ``label``."""
    label = F.when(F.col("listed"), PLUGIN_LABEL).otherwise(ORDINARY_LABEL)
    return usable(validate_sessions(ledger_df)).withColumn("label", label)


def get_invalidated_session_keys(changes: DataFrame) -> DataFrame:
    """Return the keys of sessions that changed from usable to unusable."""
    unusable = validate_sessions(changes).where(F.col("status") != USABLE)
    return label_usable_sessions(unusable.select("before.*")).select(SESSION_KEY)


class LedgerJob(MergeJob):
    """Base class for jobs that track every seen or reported session, usable or not, in ``ledger``.

    Accepts log lines or the output of :func:`union_lines_and_reports`. A report that arrives before
    its session's log lines is stored as a row without totals.
    """

    def __init__(self, spark: SparkSession, out_dir: str, catalog: Catalog) -> None:
        super().__init__(spark, out_dir)
        pin_slots(Folder(spark, out_dir), catalog)
        self._ledger = DatePartitionedTable(
            spark, f"{out_dir}/ledger", _SCHEMA, key=["player"]
        )
        self._catalog = catalog

    @abstractmethod
    def follow(self, changes: DataFrame, batch_id: int) -> None:
        """Apply a batch's ledger changes downstream. ``before`` holds each row's previous state."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Write the ledger last, so that a replay after a failure computes the same changes.
        if not self._ledger.has_load(batch_id):
            changes = materialize(self._changes(batch_df))
            self.follow(changes, batch_id)
            self._ledger.upsert(batch_id, changes)

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        incoming = materialize(self._summarise(batch_df))
        existing = self._ledger.lookup(
            incoming.select(SESSION_KEY), collect_distinct_dates(incoming)
        )
        # Each session has at most one existing and one incoming count vector.
        counts = F.aggregate(
            F.collect_list("counts"),
            F.array_repeat(F.lit(0).cast("bigint"), self._catalog.width),
            lambda acc, vector: F.zip_with(acc, vector, lambda x, y: x + y),
        )
        return (
            union_all([existing.withColumn("before", F.struct("*")), incoming])
            .groupBy(*SESSION_KEY)
            .agg(
                *build_merge_aggregates(),
                counts.alias("counts"),
                F.bool_or("listed").alias("listed"),
                F.first("before", ignorenulls=True).alias("before"),
            )
        )

    def _summarise(self, batch_df: DataFrame) -> DataFrame:
        events = parse_events(batch_df.select("line"), self._catalog)
        sessions = sessionize_with_counts(events, self._catalog)
        dfs = [sessions.select(*SESSION_KEY, *TOTALS, "counts")]
        if "report" in batch_df.columns:
            reports = filter_valid_entries(batch_df.select("report.*"))
            has_valid_date = is_date_text(F.col("d"), self._catalog.log_format.year)
            dfs.append(
                reports.where(has_valid_date)
                .distinct()
                .withColumn("listed", F.lit(True))
            )
        return union_all(dfs)
