"""Feature table with labels updated from the plugin list, whose entries arrive days late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cheatsift.conventions import ORDINARY_LABEL, PLUGIN_LABEL, SESSION_KEY
from cheatsift.operators.features import rate_vector
from cheatsift.operators.labels import filter_valid_entries
from cheatsift.runtime import materialize
from cheatsift.sinks.dated_table import DatePartitionedTable, collect_distinct_dates

_SCHEMA = (
    "player string, d string, first_label double, label double, listed_ms bigint, "
    "features array<double>"
)


class FeatureTable:
    """Table with one row per usable session, stored in ``<out_dir>/feature_table``.

    ``listed_ms`` is when the session was first reported, and ``first_label`` is its label at the
    time of the initial write.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.table = DatePartitionedTable(
            spark, f"{out_dir}/feature_table", _SCHEMA, key=["player"]
        )

    def build(self, sessions: DataFrame, plugin_list: DataFrame) -> None:
        """Overwrite the table from usable sessions with ``counts``, labelled by the plugin list."""
        unlabelled_df = sessions.select(
            *SESSION_KEY,
            F.lit(None).cast("bigint").alias("listed_ms"),
            rate_vector().alias("features"),
        )
        labelled_df = _relabel(_join_reports(unlabelled_df, plugin_list))
        labelled_df = labelled_df.withColumn("first_label", F.col("label"))
        self.table.replace(None, labelled_df, self.table.dates())

    def merge_reports(self, plugin_list: DataFrame) -> list[str]:
        """Merge new plugin list entries and return the dates with updated sessions.

        Only the reported date partitions are read, and only changed sessions are upserted.
        """
        reports = materialize(
            filter_valid_entries(plugin_list).where(F.col("d").isin(self.table.dates()))
        )
        matched_df = self.table.lookup(
            reports.select(SESSION_KEY), collect_distinct_dates(reports)
        )
        needs_update = F.col("listed_ms").isNull() | (
            F.col("reported_ms") < F.col("listed_ms")
        )
        updates = materialize(
            _relabel(_join_reports(matched_df, reports).where(needs_update))
        )
        if dates := collect_distinct_dates(updates):
            self.table.upsert(None, updates)
        return dates

    def read(self) -> DataFrame:
        """Read the feature table."""
        return self.table.read()


def _join_reports(df: DataFrame, plugin_list: DataFrame) -> DataFrame:
    first_reported_ms = F.min(F.unix_millis("listed_at")).alias("reported_ms")
    reports = (
        filter_valid_entries(plugin_list).groupBy(*SESSION_KEY).agg(first_reported_ms)
    )
    return df.join(reports, SESSION_KEY, "left")


def _relabel(df: DataFrame) -> DataFrame:
    listed_ms = F.least("listed_ms", "reported_ms")
    label = F.when(listed_ms.isNull(), ORDINARY_LABEL).otherwise(PLUGIN_LABEL)
    return df.withColumns({"listed_ms": listed_ms, "label": label})
