"""A persistent session table, updated incrementally from log loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cheatsift.conventions import SESSION_KEY
from cheatsift.operators.catalog import Catalog
from cheatsift.operators.parsing import parse_events
from cheatsift.operators.sessions import (
    build_merge_aggregates,
    sessionize,
    validate_sessions,
)
from cheatsift.runtime import materialize
from cheatsift.sinks.dated_table import DatePartitionedTable, collect_distinct_dates

_SCHEMA = (
    "player string, d string, n_events bigint, n_login bigint, n_logout bigint, online_s bigint, "
    "duration_h double, status string, first_ms bigint, last_ms bigint, first_load int, "
    "last_load int"
)


class SessionTable:
    """Sessions aggregated across all applied loads, stored in ``<out_dir>/sessions``."""

    def __init__(self, spark: SparkSession, out_dir: str, catalog: Catalog) -> None:
        self.table = DatePartitionedTable(
            spark, f"{out_dir}/sessions", _SCHEMA, key=["player"]
        )
        self._catalog = catalog

    def apply(self, log: DataFrame, load_id: int) -> None:
        """Upsert the sessions in ``log``. This is a no-op if ``load_id`` was already applied.

        Merges with stored aggregates instead of rereading earlier logs, and writes only the
        sessions affected by this load.
        """
        if self.table.has_load(load_id):
            return
        time_bounds = [F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms")]
        updates = sessionize(parse_events(log, self._catalog), *time_bounds)
        updates = materialize(
            updates.withColumns(
                {"first_load": F.lit(load_id), "last_load": F.lit(load_id)}
            )
        )
        merged = (
            self.table.lookup(
                updates.select(SESSION_KEY), collect_distinct_dates(updates)
            )
            .unionByName(updates)
            .groupBy(*SESSION_KEY)
            .agg(
                *build_merge_aggregates(),
                *(F.min(name).alias(name) for name in ("first_ms", "first_load")),
                *(F.max(name).alias(name) for name in ("last_ms", "last_load")),
            )
        )
        self.table.upsert(load_id, validate_sessions(merged))

    def read(self) -> DataFrame:
        """Return one row per session with its aggregates, status, time range and load range."""
        return self.table.read()
