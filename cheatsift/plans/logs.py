"""Queries on raw log lines and the op lookup table used to parse them."""

from pyspark.sql import DataFrame, SparkSession

from cheatsift.jobs.exports import quarantine_rejects, write_events
from cheatsift.operators import log_quality, sketches
from cheatsift.operators.parsing import parse_line_fields
from cheatsift.plans.game_data import GameData
from cheatsift.runtime import scratch_folder
from cheatsift.sources.tables import DataDir


def op_catalog(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each tracked op's player field and feature slot, logging any lookup table issues."""
    return GameData(spark, data_dir).catalog.table


def log_line_fields(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse the op, timestamp and player from each line, with nulls for missing fields."""
    data = GameData(spark, data_dir)
    return parse_line_fields(data.log, data.catalog).select(
        "line_id", "op", "stamp", "player"
    )


def log_events(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write lines that have a timestamp, tracked op and player to a table partitioned by date."""
    data = GameData(spark, data_dir)
    return write_events(
        data.log, data.catalog, out_dir or scratch_folder(spark, "events")
    )


def log_reject_quarantine(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Quarantine raw lines that yield no event by rejection reason, to help trace data loss."""
    data = GameData(spark, data_dir)
    log = data.log.select("line_id", "server", "line")
    rejects = quarantine_rejects(
        log, data.catalog, out_dir or scratch_folder(spark, "rejects")
    )
    return rejects.select("line_id", "server", "reason", "line")


def op_coverage_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare the log with the catalog to find frequent untracked ops and unused tracked ops."""
    data = GameData(spark, data_dir)
    return log_quality.compute_op_coverage(data.log, data.catalog)


def player_index_discovery(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Infer each op's player field index from the log, to extend and correct the lookup table."""
    data = GameData(spark, data_dir)
    return log_quality.discover_player_indexes(data.log, data.catalog)


def resent_line_impact(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare sessions affected by redelivered lines before and after deduplication."""
    data = GameData(spark, data_dir)
    return log_quality.compute_resend_impact(data.log, data.catalog)


def log_delivery_lag(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure ingestion lag per server, to decide when a date is complete enough to process."""
    return log_quality.compute_delivery_lag(GameData(spark, data_dir).events())


def approx_active_players(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate distinct players per date and op, with subtotals and a grand total."""
    return sketches.estimate_active_players(GameData(spark, data_dir).events())


def approx_heavy_players(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find players who generate roughly 1% or more of a date's events."""
    return sketches.find_heavy_hitters(GameData(spark, data_dir).events())
