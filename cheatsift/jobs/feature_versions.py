"""Features versioned by op catalog, so lookup changes do not break downstream readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cheatsift.conventions import SESSION_KEY
from cheatsift.functions.vectors import array_literal
from cheatsift.operators.catalog import Catalog
from cheatsift.operators.features import build_labelled_sessions, rate_vector
from cheatsift.operators.parsing import parse_events
from cheatsift.sinks.parquet import write_table
from cheatsift.sinks.slots import pin_slots, read_stored_ops
from cheatsift.sources.files import Folder

_SCHEMA = "player string, d string, label double, counts array<bigint>, features array<double>"


class FeatureVersions:
    """Manage ``<out_dir>/version=<n>`` folders, each holding ``features`` and a slot mapping."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self._spark, self._out_dir = spark, out_dir

    def build(
        self, version: int, log_df: DataFrame, catalog: Catalog, plugin_list: DataFrame
    ) -> None:
        """Build and save features using ``catalog``. A version's slot mapping is immutable."""
        pin_slots(Folder(self._spark, self._path(version)), catalog)
        sessions = build_labelled_sessions(
            parse_events(log_df, catalog), catalog, plugin_list
        )
        features = sessions.select(
            *SESSION_KEY, "label", "counts", rate_vector().alias("features")
        )
        write_table(features, f"{self._path(version)}/features")

    def read(self, version: int) -> DataFrame:
        """Read a version's sessions with their ``label``, ``counts`` and rate ``features``."""
        return self._spark.read.schema(_SCHEMA).parquet(
            f"{self._path(version)}/features"
        )

    def ops(self, version: int) -> list[str]:
        """Return a version's op codes in slot order."""
        return read_stored_ops(Folder(self._spark, self._path(version)))

    def changes(self, old: int, new: int) -> DataFrame:
        """Diff two versions, classifying each session as added, removed, recounted or same.

        Counts are compared by op code, so a shift in slot index alone is not a change.
        """
        old_df, new_df = (
            self._with_counts_by_op(version).alias(name)
            for version, name in ((old, "before"), (new, "after"))
        )
        change_type = (
            F.when(F.col("before.label").isNull(), "added")
            .when(F.col("after.label").isNull(), "removed")
            .when(F.col("before.by_op") == F.col("after.by_op"), "same")
            .otherwise("recounted")
        )
        return old_df.join(new_df, SESSION_KEY, "full").select(
            *SESSION_KEY,
            change_type.alias("change"),
            F.coalesce("after.label", "before.label").alias("label"),
            "after.features",
        )

    def _with_counts_by_op(self, version: int) -> DataFrame:
        op_counts = F.arrays_zip(
            array_literal(self.ops(version), "string").alias("op"), "counts"
        )
        return self.read(version).withColumn(
            "by_op", F.filter(op_counts, lambda op: op["counts"] > 0)
        )

    def _path(self, version: int) -> str:
        return f"{self._out_dir}/version={version:d}"
