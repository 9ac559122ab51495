"""Online intervals (stints) built by pairing logins with logouts, unlike daily sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cheatsift.conventions import ACTION, LOGOUT, SESSION_KEY
from cheatsift.functions.scalars import MS_PER_DAY, MS_PER_HOUR, floor_to, utc_date
from cheatsift.operators.ordered import with_neighbours
from cheatsift.operators.sessions import sessionize
from cheatsift.runtime import materialize

CLOSED = "closed"


def pair_logins(events: DataFrame) -> DataFrame:
    """Return one interval per consecutive login/logout pair and per unmatched login or logout."""
    auth_events = events.where(F.col("direction") != ACTION).select(
        "player", "ms", "line_id", (F.col("direction") == LOGOUT).alias("is_logout")
    )
    ordered_events = with_neighbours(
        materialize(auth_events),
        keys=["player"],
        order=["ms", "is_logout", "line_id"],
        neighbours={
            "after_logout": ("is_logout", -1),
            "before_logout": ("is_logout", 1),
            "next_ms": ("ms", 1),
        },
    )

    is_logout = F.col("is_logout")
    before_logout = F.col("before_logout")
    is_matched_logout = is_logout & F.col("after_logout").eqNullSafe(False)
    kind = (
        F.when(is_logout, "no_login").when(before_logout, CLOSED).otherwise("no_logout")
    )
    login_ms = F.when(~is_logout, F.col("ms"))
    logout_ms = F.when(is_logout, F.col("ms")).when(before_logout, F.col("next_ms"))
    return ordered_events.where(~is_matched_logout).select(
        "line_id",
        "player",
        kind.alias("kind"),
        login_ms.alias("login_ms"),
        logout_ms.alias("logout_ms"),
        ((logout_ms - login_ms) / MS_PER_HOUR).alias("duration_h"),
    )


def compute_online_hours(events: DataFrame) -> DataFrame:
    """Return hours in completed intervals and ``session_status`` per player and calendar day.

    ``carried_h`` is the part of ``online_h`` from intervals that started on an earlier day.
    """
    # Actions only show that a session exists, so deduplicate them to one row per session. The
    # result is small enough to materialize, so intervals and sessions share one scan of the log.
    is_auth_event = F.col("direction") != ACTION
    auth_cols = (
        F.when(is_auth_event, F.col(name)).alias(name) for name in ("ms", "line_id")
    )
    deduped = materialize(
        events.select(*SESSION_KEY, "direction", "online_s", *auth_cols).distinct()
    )
    statuses = sessionize(deduped).selectExpr(*SESSION_KEY, "status AS session_status")
    return _aggregate_hours_by_day(pair_logins(deduped)).join(
        statuses, SESSION_KEY, "left"
    )


def _aggregate_hours_by_day(intervals: DataFrame) -> DataFrame:
    login = F.col("login_ms")
    logout = F.col("logout_ms")
    day_start = F.col("midnight")
    day_starts = F.sequence(floor_to(login, MS_PER_DAY), logout - 1, F.lit(MS_PER_DAY))
    daily_intervals = intervals.where(
        (F.col("kind") == CLOSED) & (logout > login)
    ).withColumn("midnight", F.explode(day_starts))
    online_ms = F.least(logout, day_start + MS_PER_DAY) - F.greatest(login, day_start)
    carryover_ms = F.when(login < day_start, online_ms).otherwise(0)
    return (
        daily_intervals.withColumn("d", utc_date(day_start))
        .groupBy(*SESSION_KEY)
        .agg(
            (F.sum(online_ms) / MS_PER_HOUR).alias("online_h"),
            (F.sum(carryover_ms) / MS_PER_HOUR).alias("carried_h"),
        )
    )
