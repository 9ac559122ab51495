"""Queries on sessions and time online."""

from pyspark.sql import DataFrame, SparkSession

from cheatsift.operators import stints
from cheatsift.operators.cases import build_session_funnel
from cheatsift.operators.sessions import SESSION_COLUMNS, rank_by_duration
from cheatsift.plans.game_data import GameData
from cheatsift.sources.tables import DataDir


def player_sessions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return one session per player and date, with login/logout counts, hours online and status."""
    return GameData(spark, data_dir).sessions().select(*SESSION_COLUMNS)


def session_duration_ranking(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank balanced sessions by hours online to expose implausibly long or negative durations."""
    return rank_by_duration(GameData(spark, data_dir).sessions())


def session_funnel_by_date(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count sessions passing each validation stage per date, and flag dates in the plugin list."""
    data = GameData(spark, data_dir)
    return build_session_funnel(data.sessions(), data.plugin_list, data.log_format)


def login_logout_stints(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Pair logins with logouts across dates, keeping unmatched events that unbalance sessions."""
    data = GameData(spark, data_dir)
    events = data.events(data.log_format.login_op, data.log_format.logout_op)
    return stints.pair_logins(events)


def overnight_online_hours(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute hours online per calendar day, including overnight play that validation drops."""
    data = GameData(spark, data_dir)
    return stints.compute_online_hours(data.events())
