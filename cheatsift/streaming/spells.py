"""Gap-based sessionization of player activity, independent of login and logout events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cheatsift.functions.scalars import MS_PER_DAY, MS_PER_MINUTE, floor_to, utc_date
from cheatsift.operators.catalog import Catalog
from cheatsift.operators.parsing import parse_events
from cheatsift.runtime import materialize, union_all
from cheatsift.sinks.dated_table import DatePartitionedTable, collect_distinct_dates
from cheatsift.streaming.base import MergeJob

_SCHEMA = "player string, start_ms bigint, end_ms bigint, n_events bigint, d string"
_MULTI_DAY_PARTITION = "over-a-day"


class ActivitySpells(MergeJob):
    """Maintains each player's activity periods in ``spells``, partitioned by UTC start date.

    A period ends after more than ``gap_minutes`` of inactivity. A late-arriving line may extend a
    period or merge two. The few periods longer than a day go to a dedicated partition, so a lookup
    only needs to read that partition and the dates around the new line.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, catalog: Catalog, gap_minutes: int = 30
    ) -> None:
        super().__init__(spark, out_dir)
        self._catalog = catalog
        self._gap_ms = gap_minutes * MS_PER_MINUTE
        self._spells = DatePartitionedTable(
            spark, f"{out_dir}/spells", _SCHEMA, ["player", "start_ms"]
        )

    def apply(self, batch_df: DataFrame, load_id: int) -> None:
        # Events in one gap-sized time bucket always belong to the same activity period, so
        # pre-aggregate to one row per bucket. This bounds the row count even for skewed players.
        intervals_df = materialize(
            parse_events(batch_df, self._catalog)
            .groupBy("player", floor_to(F.col("ms"), self._gap_ms).alias("period"))
            .agg(
                F.min("ms").alias("start_ms"),
                F.max("ms").alias("end_ms"),
                F.count("*").alias("n_events"),
            )
            .drop("period")
        )
        stored_df = self._spells.lookup(
            intervals_df.select("player"), self._dates_within_reach(intervals_df)
        )
        changed_df = materialize(
            self._changed_spells(union_all([stored_df, intervals_df]))
        )
        new_key = F.struct("start_ms", "d")
        stale_keys = F.inline(F.filter("stored_as", lambda key: key != new_key))
        self._spells.upsert(
            load_id, changed_df, removed=changed_df.select("player", stale_keys)
        )

    def read(self) -> DataFrame:
        return self._spells.read().drop("d")

    def _dates_within_reach(self, intervals_df: DataFrame) -> list[str]:
        """Return the partitions that may contain a period within one gap of the new events."""
        first_day_ms = floor_to(
            F.col("start_ms") - self._gap_ms - MS_PER_DAY, MS_PER_DAY
        )
        day_starts = F.sequence(
            first_day_ms, F.col("end_ms") + self._gap_ms, F.lit(MS_PER_DAY)
        )
        days_df = intervals_df.select(F.explode(day_starts).alias("midnight"))
        return [
            *collect_distinct_dates(
                days_df.withColumn("d", utc_date(F.col("midnight")))
            ),
            _MULTI_DAY_PARTITION,
        ]

    def _changed_spells(self, intervals_df: DataFrame) -> DataFrame:
        """Merge intervals at most one gap apart and return the periods with new rows (null ``d``)."""
        start = F.col("start_ms")
        end = F.col("end_ms")
        is_stored = F.col("d").isNotNull()
        player_window = Window.partitionBy("player").orderBy(start, end, "d")
        prev_max_end = F.max(end).over(
            player_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        partition = F.when(end - start > MS_PER_DAY, _MULTI_DAY_PARTITION).otherwise(
            utc_date(start)
        )
        return (
            intervals_df.withColumn("after_pause", start > prev_max_end + self._gap_ms)
            .withColumn("spell", F.count_if("after_pause").over(player_window))
            .groupBy("player", "spell")
            .agg(
                F.min(start).alias("start_ms"),
                F.max(end).alias("end_ms"),
                F.sum("n_events").alias("n_events"),
                F.collect_list(F.when(is_stored, F.struct(start, "d"))).alias(
                    "stored_as"
                ),
                F.bool_or(~is_stored).alias("changed"),
            )
            .where("changed")
            .withColumn("d", partition)
        )
