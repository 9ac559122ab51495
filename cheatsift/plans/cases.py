"""Queries on the known plugin users."""

from pyspark.sql import DataFrame, SparkSession

from cheatsift.operators import cases
from cheatsift.plans.game_data import GameData
from cheatsift.sources.tables import DataDir


def plugin_users_by_date(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the known plugin users grouped by date."""
    return cases.group_players_by_date(GameData(spark, data_dir).plugin_list)


def plugin_cases(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Deduplicate the plugin list to one row per player and date, which scales to any game size."""
    return cases.deduplicate_cases(GameData(spark, data_dir).plugin_list)


def plugin_list_outcomes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report whether each known case reaches the labelled features, or which stage drops it."""
    data = GameData(spark, data_dir)
    return cases.get_case_outcomes(data.sessions(), data.plugin_list)


def repeat_offender_history(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize each known plugin user's offence history and activity after the last offence."""
    data = GameData(spark, data_dir)
    return cases.build_offender_history(data.sessions(), data.plugin_list)


def plugin_prevalence_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute plugin prevalence by server and date, with subtotals and a grand total."""
    data = GameData(spark, data_dir)
    return cases.build_prevalence_rollup(data.events(), data.plugin_list)


def plugin_report_delay(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure reporting delay in days, to decide when a date's labels are ready for training."""
    return cases.compute_report_delays(GameData(spark, data_dir).plugin_list)
