"""Queries on individual features: class separation and drift of op rates."""

from pyspark.sql import DataFrame, SparkSession

from cheatsift.operators import libsvm, rate_statistics, sketches
from cheatsift.plans.game_data import GameData
from cheatsift.sources.tables import DataDir


def op_rate_class_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize each tracked op's rate for plugin users and ordinary players."""
    data = GameData(spark, data_dir)
    sessions = data.labelled(data.usable_with_counts(dense=False))
    return rate_statistics.compute_class_profile(sessions, data.catalog)


def op_rate_separation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure how well each op's rate alone separates the classes, for feature selection."""
    data = GameData(spark, data_dir)
    sessions = data.labelled(data.usable_with_counts(dense=False))
    return rate_statistics.compute_class_separation(sessions, data.catalog)


def op_rate_correlation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute pairwise correlations between op rates to find redundant features."""
    data = GameData(spark, data_dir)
    return rate_statistics.compute_correlations(data.usable_with_counts(), data.catalog)


def feature_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure each op's drift from the saved features that earlier models were trained on."""
    data = GameData(spark, data_dir)
    baseline = libsvm.to_sparse_examples(
        libsvm.parse_lines(data.table("saved_features"))
    )
    return rate_statistics.compute_drift(
        data.usable_with_counts(dense=False), baseline, data.catalog
    )


def rate_outlier_sessions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find sessions above the ordinary-class p99 rate in three or more ops, and list those ops."""
    data = GameData(spark, data_dir)
    sessions = data.labelled(data.usable_with_counts(dense=False))
    return rate_statistics.find_outlier_sessions(sessions, data.catalog)


def approx_rate_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the quantiles that split each op's rate into 32 equal-frequency bins."""
    data = GameData(spark, data_dir)
    return sketches.estimate_rate_quantiles(data.usable_with_counts(), data.catalog)
