"""Queries for each stage of the classifiers' feature pipeline."""

from pyspark.sql import DataFrame, SparkSession

from cheatsift.conventions import SESSION_KEY
from cheatsift.jobs.exports import load_saved_features
from cheatsift.jobs.feature_versions import FeatureVersions
from cheatsift.operators import features
from cheatsift.operators.catalog import load_catalog
from cheatsift.operators.sessions import usable
from cheatsift.plans.game_data import GameData
from cheatsift.runtime import scratch_folder
from cheatsift.sources.tables import DataDir, read_table


def labelled_features(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each usable session's label and hourly rate for every tracked op."""
    data = GameData(spark, data_dir)
    return features.build_rate_features(data.labelled(data.usable_with_counts()))


def session_action_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return non-zero counts and rates in long format, suited to analysis and large catalogs."""
    data = GameData(spark, data_dir)
    rates = data.catalog.name_slots(
        features.compute_action_rates(data.usable_with_counts(dense=False))
    )
    return rates.select(*SESSION_KEY, "op", "slot", "cnt", "rate")


def normalized_features(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each session's L2-normalized rates, the input to every classifier."""
    return GameData(spark, data_dir).examples()


def train_test_split(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Assign labelled sessions to buckets and a 70/30 split, deterministically on any cluster."""
    data = GameData(spark, data_dir)
    return features.with_split(
        data.labelled(usable(data.sessions()).select(*SESSION_KEY))
    )


def split_class_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count plugin and ordinary sessions in the train and test sets."""
    return features.class_counts(train_test_split(spark, data_dir))


def saved_features_read(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Parse saved LibSVM text into labelled vectors of size 200, quarantining malformed lines."""
    lines = read_table(spark, data_dir, "saved_features")
    return load_saved_features(
        lines, out_dir or scratch_folder(spark, "saved-features")
    )


def catalog_change_backfill(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write features for the current and revised lookups, and return the diff per session."""
    data = GameData(spark, data_dir)
    versions = FeatureVersions(
        spark, out_dir or scratch_folder(spark, "feature-versions")
    )
    for version, lookup_name in enumerate(("op_lookup", "op_lookup_next"), start=1):
        catalog = load_catalog(data.table(lookup_name), data.log_format)
        versions.build(version, data.log, catalog, data.plugin_list)
    return versions.changes(old=1, new=2)
