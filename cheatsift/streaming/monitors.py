"""Counts over event-time windows, stored in tables partitioned by the window's UTC date."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cheatsift.functions.scalars import (
    MS_PER_HOUR,
    MS_PER_MINUTE,
    floor_to,
    isin_numbers,
    utc_date,
)
from cheatsift.operators.catalog import Catalog
from cheatsift.operators.parsing import parse_events
from cheatsift.operators.skew import reduce_in_ranges
from cheatsift.runtime import materialize, union_all
from cheatsift.sinks.dated_table import DatePartitionedTable
from cheatsift.streaming.base import MergeJob

_HOURLY_COUNTS = (
    "hour_ms bigint, op string, n_events bigint, n_players bigint, d string"
)
_PLAYERS = "hour_ms bigint, op string, player string, d string"
_MINUTES = "player string, minute_ms bigint, op string, n_events bigint, hour_ms bigint, d string"
_ALERTS = "player string, window_ms bigint, n_events bigint, n_ops bigint, d string"


def _build_hour_pruning_filter(rows: DataFrame) -> tuple[set[str], Column]:
    """Return the partition dates and predicate that restrict a read to the hours in ``rows``."""
    date_by_hour = dict(
        rows.select("hour_ms", utc_date(F.col("hour_ms"))).distinct().collect()
    )
    return set(date_by_hour.values()), isin_numbers("hour_ms", date_by_hour)


class HourlyOpCounts(MergeJob):
    """Maintains event counts and exact distinct player counts per op and hour in ``counts``."""

    def __init__(self, spark: SparkSession, out_dir: str, catalog: Catalog) -> None:
        super().__init__(spark, out_dir)
        self._catalog = catalog
        key_cols = ["hour_ms", "op"]
        sort_cols = ["hour_ms"]
        self._counts = DatePartitionedTable(
            spark, f"{out_dir}/counts", _HOURLY_COUNTS, key_cols, sort_cols
        )
        self._counted = DatePartitionedTable(
            spark, f"{out_dir}/counted_players", _PLAYERS, order=sort_cols
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        key_cols = ["hour_ms", "op", "player"]
        hour = floor_to(F.col("ms"), MS_PER_HOUR)
        events = parse_events(batch_df, self._catalog)
        incoming = materialize(events.withColumn("hour_ms", hour).select(key_cols))
        pruning_filter = _build_hour_pruning_filter(incoming)
        # Avoid a join: files with millions of counted players are small enough to be auto-broadcast.
        occurrences = union_all(
            df.select(
                *key_cols, F.lit(n).alias("n_events"), F.lit(n).alias("n_players")
            )
            for df, n in ((incoming, 1), (self._counted.read(*pruning_filter), 0))
        )
        changes = materialize(
            reduce_in_ranges(occurrences, key_cols, n_events=F.sum, n_players=F.min)
            .where(F.col("n_events") > 0)
            .withColumn("d", utc_date(F.col("hour_ms")))
        )
        counts = (
            union_all([self._counts.read(*pruning_filter), changes])
            .groupBy("hour_ms", "op", "d")
            .agg(
                *(F.sum(name).alias(name) for name in ("n_events", "n_players")),
                F.count("player").alias("n_changes"),
            )
        )
        # Write counts first, or a replay after a failure between the writes would find no new players.
        self._counts.upsert(batch_id, counts.where(F.col("n_changes") > 0))
        self._counted.append(
            batch_id, changes.where(F.col("n_players") == 1), rebalance=False
        )

    def read(self) -> DataFrame:
        return self._counts.read().drop("d")


class BurstAlerts(MergeJob):
    """Maintains a row in ``alerts`` per player and window with at least ``min_events`` events.

    Windows are ``window_minutes`` long and slide by one minute.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        catalog: Catalog,
        min_events: int = 20,
        window_minutes: int = 5,
    ) -> None:
        super().__init__(spark, out_dir)
        self._catalog = catalog
        self._min_events = min_events
        # Maximum distance, in milliseconds, between two minute buckets in the same window.
        self._reach = (window_minutes - 1) * MS_PER_MINUTE
        self._minutes = DatePartitionedTable(
            spark, f"{out_dir}/minutes", _MINUTES, order=["hour_ms"]
        )
        self._alerts = DatePartitionedTable(
            spark, f"{out_dir}/alerts", _ALERTS, ["player", "window_ms"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        minute = F.col("minute_ms")
        incoming = materialize(
            parse_events(batch_df, self._catalog)
            .groupBy(
                "player", floor_to(F.col("ms"), MS_PER_MINUTE).alias("minute_ms"), "op"
            )
            .agg(F.count("*").alias("n_events"))
            .withColumns(
                {"hour_ms": floor_to(minute, MS_PER_HOUR), "d": utc_date(minute)}
            )
        )
        # For each player, these hours cover every window that contains a new event.
        first_hour = floor_to(minute - self._reach, MS_PER_HOUR)
        affected_hours = F.sequence(
            first_hour, minute + self._reach, F.lit(MS_PER_HOUR)
        )
        player_hours = incoming.select(
            "player", F.explode(affected_hours).alias("hour_ms")
        )
        existing = self._minutes.read(*_build_hour_pruning_filter(player_hours))
        existing = existing.join(
            player_hours.distinct(), ["player", "hour_ms"], "left_semi"
        )

        alerts = self._bursts(
            union_all([existing, incoming.withColumn("new", F.lit(True))])
        )
        # Write alerts first, or a replay after a failure between the writes would double-count the batch.
        self._alerts.upsert(
            batch_id, alerts.where("new").withColumn("d", utc_date(F.col("window_ms")))
        )
        self._minutes.append(batch_id, incoming)

    def read(self) -> DataFrame:
        return self._alerts.read().drop("d")

    def _bursts(self, minute_counts: DataFrame) -> DataFrame:
        """Return windows that reach the threshold, first pruning minutes with too few nearby events.

        Each batch adds one row per player, minute and op, so the window size is bounded by time
        rather than by event volume.
        """
        minute = F.col("minute_ms")
        player_window = Window.partitionBy("player").orderBy(minute)
        centered_window = player_window.rangeBetween(-self._reach, self._reach)
        window_starts = F.sequence(minute - self._reach, minute, F.lit(MS_PER_MINUTE))
        return (
            minute_counts.withColumn(
                "n_around", F.sum("n_events").over(centered_window)
            )
            .where(F.col("n_around") >= self._min_events)
            .withColumn("window_ms", F.explode(window_starts))
            .groupBy("player", "window_ms")
            .agg(
                F.sum("n_events").alias("n_events"),
                F.count_distinct("op").alias("n_ops"),
                F.bool_or("new").alias("new"),
            )
            .where(F.col("n_events") >= self._min_events)
        )
