"""Approximate aggregations using mergeable sketches: one pass and a fixed-size shuffle per task."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cheatsift.operators.catalog import Catalog

# A theta sketch of 2^14 hashes is exact up to that many players, with about 0.8% error above that.
_THETA_LOG_SIZE = 14
# The quantile sketch's relative rank error is at most 1/accuracy.
_QUANTILE_ACCURACY = 2000


def estimate_active_players(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct players per date and op, with ``ALL`` rows for totals.

    A theta sketch keeps the smallest hashes, so row order and duplicates do not affect estimates.
    """
    # Add a prefix because the sketch ignores empty strings.
    prefixed_player = F.concat(F.lit(":"), F.col("player"))
    sketches = events.groupBy("d", "op").agg(
        F.count("*").alias("n"),
        F.theta_sketch_agg(prefixed_player, _THETA_LOG_SIZE).alias("players"),
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("players", _THETA_LOG_SIZE))
    return (
        sketches.cube("d", "op")
        .agg(F.sum("n").alias("n_events"), estimate.alias("approx_players"))
        .fillna("ALL", ["d", "op"])
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all players with at least ``min_share`` of a date's events, and none below half that.

    The sketch's count error is at most 3.5 * events / counters, which here is a sixteenth of
    ``min_share``. The threshold is midway between ``min_share`` and half of it.
    """
    threshold = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    n_counters = math.ceil(3.5 * 16 / min_share)
    top_players = F.call_function(
        "approx_top_k", F.col("player"), F.lit(top_k), F.lit(n_counters)
    )
    return (
        events.groupBy("d")
        .agg(top_players.alias("busiest"), F.count("*").alias("day_events"))
        .select("d", F.inline("busiest").alias("player", "approx_events"), "day_events")
        .where(F.col("approx_events") >= threshold * F.col("day_events"))
    )


def estimate_rate_quantiles(
    sessions: DataFrame, catalog: Catalog, n_bins: int = 32
) -> DataFrame:
    """Estimate equal-frequency bin boundaries for each op's rates over usable sessions."""
    probabilities = [k / n_bins for k in range(1, n_bins)]
    rate = F.col("cnt") / F.col("duration_h")
    slot_quantiles = (
        sessions.select("duration_h", F.posexplode_outer("counts").alias("slot", "cnt"))
        .groupBy("slot")
        .agg(
            F.percentile_approx(rate, probabilities, _QUANTILE_ACCURACY).alias("cuts"),
            F.count("*").alias("n_sessions"),
        )
    )
    return (
        catalog.name_slots(slot_quantiles)
        .select("op", F.posexplode("cuts").alias("k", "cut"), "n_sessions")
        .withColumn("k", F.col("k") + 1)
    )
