"""Queries that detect suspicious behaviour without a classifier."""

from pyspark.sql import DataFrame, SparkSession

from cheatsift.models.clusters import cluster_play_styles
from cheatsift.models.training_data import Examples, materialize_examples
from cheatsift.operators import behaviour
from cheatsift.operators.contacts import compute_contact_risks
from cheatsift.operators.lookalikes import find_similar_sessions
from cheatsift.operators.rings import find_login_rings
from cheatsift.plans.game_data import GameData
from cheatsift.sources.tables import DataDir


def player_behaviour_shift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each player's consecutive sessions to detect when plugin use starts or stops."""
    return behaviour.compute_behaviour_shifts(GameData(spark, data_dir).examples())


def action_timing_regularity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure the regularity of each session's action timing, as a sign of automation."""
    data = GameData(spark, data_dir)
    return behaviour.compute_timing_regularity(data.events(), data.plugin_list)


def action_sequence_patterns(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find frequent action trigrams in plugin sessions and compute their lift."""
    data = GameData(spark, data_dir)
    return behaviour.mine_sequence_patterns(
        data.events(), data.plugin_list, data.catalog
    )


def synchronized_login_rings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find account groups with repeated same-second logins and count their known plugin users."""
    data = GameData(spark, data_dir)
    return find_login_rings(data.events(data.log_format.login_op), data.plugin_list)


def contact_risk_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Propagate risk from known plugin users through their interactions to find recipients."""
    data = GameData(spark, data_dir)
    return compute_contact_risks(data.log, data.catalog, data.plugin_list)


def lookalike_sessions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find sessions labelled ordinary with similarity >= 0.95 to other players' plugin sessions."""
    data = GameData(spark, data_dir)
    return find_similar_sessions(data.examples(), data.catalog.width)


def behaviour_clusters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster sessions into eight play styles to find script families and plugin-heavy clusters."""
    data = GameData(spark, data_dir)
    return cluster_play_styles(
        Examples.of(materialize_examples(data.examples()), data.catalog.width)
    )
