"""Aggregate events into sessions, one per player and date.

A session consists of a few sums. These are partially aggregated before the shuffle, so an account
that writes a third of the log shuffles one row per input task, and totals are additive across loads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cheatsift.conventions import LOGIN, LOGOUT, SESSION_KEY
from cheatsift.functions import vectors
from cheatsift.functions.scalars import SECONDS_PER_HOUR
from cheatsift.operators.catalog import Catalog
from cheatsift.operators.ordered import with_position
from cheatsift.runtime import broadcast_if_small

UNBALANCED = "unbalanced"
NOT_POSITIVE = "not_positive"
USABLE = "usable"

TOTALS = ["n_events", "n_login", "n_logout", "online_s"]
SESSION_COLUMNS = [
    *SESSION_KEY,
    "n_events",
    "n_login",
    "n_logout",
    "duration_h",
    "status",
]

# Keeps one counter column per op within the 100-field limit of whole-stage code generation.
MAX_COUNTER_COLUMNS = 90


def build_total_aggregates(copies: str = "1") -> list[Column]:
    """Build the aggregates named in ``TOTALS``, weighting each row by the ``copies`` column."""
    return [
        F.expr(f"sum({copies}) AS n_events"),
        F.expr(f"sum(if(direction = {LOGIN}, {copies}, 0)) AS n_login"),
        F.expr(f"sum(if(direction = {LOGOUT}, {copies}, 0)) AS n_logout"),
        F.expr(f"sum(online_s * {copies}) AS online_s"),
    ]


def build_merge_aggregates() -> list[Column]:
    """Build the aggregates that merge partial ``TOTALS``."""
    return [F.sum(name).alias(name) for name in TOTALS]


def validate_sessions(totals: DataFrame) -> DataFrame:
    """Add ``duration_h`` and ``status`` to rows of ``TOTALS``.

    The duration is null unless the login and logout counts match. Logins are not paired with
    logouts, so the duration may be zero, negative or above 24 hours.
    """
    duration = f"if(n_login = n_logout, online_s / {SECONDS_PER_HOUR}, NULL)"
    status = f"""CASE WHEN n_login != n_logout THEN '{UNBALANCED}'
                      WHEN online_s > 0 THEN '{USABLE}' ELSE '{NOT_POSITIVE}' END"""
    return totals.withColumns(
        {"duration_h": F.expr(duration), "status": F.expr(status)}
    )


def balanced(sessions: DataFrame) -> DataFrame:
    """Filter to sessions with equal login and logout counts, including those with neither."""
    return sessions.where(F.col("status") != UNBALANCED)


def usable(sessions: DataFrame) -> DataFrame:
    """Filter to balanced sessions with a positive duration. Only these have hourly rates."""
    return sessions.where(F.col("status") == USABLE)


def sessionize(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate events to one validated row per session, with ``TOTALS`` and any ``extra_aggs``."""
    return validate_sessions(
        events.groupBy(*SESSION_KEY).agg(*build_total_aggregates(), *extra_aggs)
    )


def sessionize_with_counts(
    events: DataFrame, catalog: Catalog, dense: bool = True
) -> DataFrame:
    """Build sessions with ``counts``, an array of event counts indexed by slot.

    If ``dense`` is false and the catalog is large, ``counts`` is a sparse map of the observed slots.
    """
    if catalog.width <= MAX_COUNTER_COLUMNS:
        count_exprs = (
            f"count(*) FILTER (WHERE slot = {slot})" for slot in range(catalog.width)
        )
        counts = F.expr(f"array({', '.join(count_exprs)})").cast("array<bigint>")
        return sessionize(events, counts.alias("counts"))

    # Pre-aggregate by op so that each session collects at most one row per catalog entry.
    per_op = events.groupBy(*SESSION_KEY, "slot").agg(*build_total_aggregates())
    slot_counts = F.sort_array(F.collect_list(F.struct("slot", "n_events")))
    totals = per_op.groupBy(*SESSION_KEY).agg(
        *build_merge_aggregates(), slot_counts.alias("seen")
    )
    if dense:
        counts = vectors.densify(
            F.col("seen.slot"), F.col("seen.n_events"), catalog.width
        )
    else:
        counts = F.map_from_entries("seen")
    return validate_sessions(totals).withColumn("counts", counts).drop("seen")


def rank_by_duration(sessions: DataFrame) -> DataFrame:
    """Rank balanced sessions longest first, adding ``position`` and the fraction that are longer."""
    durations = balanced(sessions).select(*SESSION_KEY, "duration_h")
    ranked = with_position(durations, [F.desc("duration_h"), *SESSION_KEY])
    shares = ranked.groupBy("duration_h").agg(
        F.min((F.col("position") - 1) / F.col("n_positions")).alias("share_longer")
    )
    return ranked.join(broadcast_if_small(shares), "duration_h").select(
        *SESSION_KEY, "duration_h", "position", "share_longer"
    )
