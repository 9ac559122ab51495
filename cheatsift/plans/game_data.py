"""Source tables in a data directory, and the pipeline stages shared by most queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cheatsift.models.training_data import Split
from cheatsift.operators.catalog import Catalog, load_catalog
from cheatsift.operators.features import build_unit_features
from cheatsift.operators.labels import with_date_listed, with_label
from cheatsift.operators.parsing import parse_events, parse_events_for_ops
from cheatsift.operators.sessions import sessionize, sessionize_with_counts, usable
from cheatsift.sources.tables import DataDir, DataFolder, read_table


class GameData:
    """Lazy views of one data directory. Only ``catalog`` and ``split`` are evaluated eagerly."""

    def __init__(self, spark: SparkSession, data_dir: DataDir) -> None:
        self._spark, self._data_dir = spark, data_dir
        self.log_format = DataFolder.of(data_dir).log_format

    def table(self, name: str) -> DataFrame:
        """Read a table from the data directory."""
        return read_table(self._spark, self._data_dir, name)

    @cached_property
    def log(self) -> DataFrame:
        """The raw log lines."""
        return self.table("game_log")

    @cached_property
    def plugin_list(self) -> DataFrame:
        """The list of known plugin users."""
        return self.table("plugin_list")

    @cached_property
    def catalog(self) -> Catalog:
        """The catalog of tracked ops."""
        return load_catalog(self.table("op_lookup"), self.log_format)

    def events(self, *ops: str) -> DataFrame:
        """Parse events for the given ops, or for all tracked ops if none are given."""
        if ops:
            return parse_events_for_ops(self.log, self.catalog, ops)
        return parse_events(self.log, self.catalog)

    def sessions(self) -> DataFrame:
        """Return all sessions with their totals and status."""
        return sessionize(self.events())

    def usable_with_counts(self, dense: bool = True) -> DataFrame:
        """Return usable sessions with op counts. Zeros may be omitted if ``dense`` is false."""
        return usable(sessionize_with_counts(self.events(), self.catalog, dense))

    def labelled(self, sessions: DataFrame) -> DataFrame:
        """Add the label column to ``sessions``."""
        return with_label(sessions, self.plugin_list)

    def examples(self) -> DataFrame:
        """Return labelled, L2-normalized feature vectors."""
        return build_unit_features(self.labelled(self.usable_with_counts()))

    def examples_with_date_listed(self) -> DataFrame:
        """Return the examples with a flag for whether the plugin list covers their date."""
        return with_date_listed(self.examples(), self.plugin_list, self.log_format)

    def split(self) -> Split:
        """Return a 70/30 train/test split of the examples."""
        return Split.of(self.examples(), self.catalog.width)
