"""Data quality checks on the raw log: catalog coverage, duplicate delivery and late arrival."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cheatsift.conventions import SESSION_KEY
from cheatsift.functions import log_line
from cheatsift.functions.scalars import percentile_position, strip
from cheatsift.operators.catalog import Catalog
from cheatsift.operators.ordered import with_running_totals
from cheatsift.operators.parsing import (
    parse_line_fields,
    parse_events,
    parse_events_for_ops,
    with_op,
)
from cheatsift.operators.sessions import build_total_aggregates, validate_sessions
from cheatsift.runtime import fits_broadcast, materialize

LATE_AFTER_S = 7200


def compute_op_coverage(log: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute line, event and player counts and the time range of each op in the log or catalog."""
    has_timestamp = F.col("stamp").isNotNull()
    # Use numeric timestamps: min/max can hash-aggregate numbers, but strings force a sort.
    lines = parse_line_fields(log, catalog).select(
        "op",
        F.when(has_timestamp, F.col("player")).alias("player"),
        F.when(has_timestamp, log_line.timestamp_number()).alias("at"),
    )
    per_player = (
        lines.where(F.col("op").isNotNull())
        .groupBy("op", "player")
        .agg(
            F.count("*").alias("n"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
        )
    )
    year = catalog.log_format.year
    per_op = per_player.groupBy("op").agg(
        F.sum("n").alias("n_lines"),
        F.sum(F.when(F.col("player").isNotNull(), F.col("n"))).alias("n_events"),
        F.count("player").alias("n_players"),
        log_line.timestamp_from_number(F.min("first"), year).alias("first_stamp"),
        log_line.timestamp_from_number(F.max("last"), year).alias("last_stamp"),
    )
    return per_op.join(catalog.table, "op", "full").select(
        "op",
        F.col("slot").isNotNull().alias("tracked"),
        *(
            F.zeroifnull(name).alias(name)
            for name in ("n_lines", "n_events", "n_players")
        ),
        "first_stamp",
        "last_stamp",
    )


def discover_player_indexes(log: DataFrame, catalog: Catalog) -> DataFrame:
    """For each op, tracked or not, find the argument that most often holds a player who logged in."""
    logins = parse_events_for_ops(log, catalog, [catalog.log_format.login_op])
    known_players = materialize(
        logins.where(F.col("player") != "")
        .select(F.col("player").alias("field"), F.lit(True).alias("hit"))
        .distinct()
    )

    fields = (
        with_op(log)
        .where(F.col("op").isNotNull())
        .select(
            "op", F.posexplode_outer(log_line.argument_fields()).alias("idx", "field")
        )
        .select(
            "op", F.zeroifnull("idx").alias("idx"), strip(F.col("field")).alias("field")
        )
    )
    if fits_broadcast(known_players):
        joined = fields.withColumn("count", F.lit(1)).join(
            F.broadcast(known_players), "field", "left"
        )
    else:
        # Pre-aggregate to avoid join skew: each value then has one row per op and argument index.
        joined = (
            fields.groupBy("op", "idx", "field")
            .count()
            .join(known_players, "field", "left")
        )

    per_index = joined.groupBy("op", "idx").agg(
        F.sum("count").alias("n_lines"),
        F.sum(F.when(F.col("hit"), F.col("count"))).alias("hits"),
    )
    ranking_key = F.when(F.col("hits") > 0, F.struct("hits", -F.col("idx")))
    per_op = per_index.groupBy("op").agg(
        F.max("n_lines").alias("n_lines"),
        F.max_by("idx", ranking_key).alias("best_idx"),
        F.zeroifnull(F.max("hits")).alias("n_hits"),
    )
    catalog_indexes = catalog.table.select(
        "op", F.col("player_idx").alias("catalog_idx")
    )
    return per_op.join(catalog.hint(catalog_indexes), "op", "left")


def compute_resend_impact(log: DataFrame, catalog: Catalog) -> DataFrame:
    """Compare sessions with resent lines before and after deduplicating on server and line."""
    events = parse_events(log.groupBy("server", "line").count(), catalog)
    sessions = events.groupBy(*SESSION_KEY).agg(
        *build_total_aggregates(),
        F.struct(*build_total_aggregates(copies="count")).alias("delivered"),
    )
    deduplicated = validate_sessions(
        sessions.where(F.col("delivered.n_events") > F.col("n_events"))
    )
    rename_map = {
        "n_events": "clean_events",
        "status": "clean_status",
        "duration_h": "clean_duration_h",
    }
    delivered = deduplicated.withColumnsRenamed(rename_map).select(
        *SESSION_KEY, *rename_map.values(), "delivered.*"
    )
    return validate_sessions(delivered).select(
        *SESSION_KEY, *rename_map, *rename_map.values()
    )


def compute_delivery_lag(
    events: DataFrame, late_after_s: int = LATE_AFTER_S
) -> DataFrame:
    """Compute exact percentiles of event-to-landing lag in seconds, per server and date."""
    keys = ["server", "d"]
    lag = F.floor(F.unix_millis("landed_at") / 1000) - F.floor(F.col("ms") / 1000)
    histogram = events.groupBy(*keys, lag.alias("lag_s")).count()

    def percentile(percent: int) -> Column:
        position = percentile_position(F.col("count_total"), percent)
        return F.min(F.when(F.col("count_running") >= position, F.col("lag_s")))

    late_count = F.when(F.col("lag_s") > late_after_s, F.col("count")).otherwise(0)
    return (
        with_running_totals(histogram, keys, ["lag_s"], ["count"])
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("n_events"),
            F.sum(late_count).alias("n_late"),
            percentile(50).alias("median_lag_s"),
            percentile(99).alias("p99_lag_s"),
            F.max("lag_s").alias("max_lag_s"),
        )
    )
