"""Reports on known plugin cases: counts, prevalence and outcomes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cheatsift.conventions import PLUGIN_LABEL, SESSION_KEY, LogFormat
from cheatsift.functions.scalars import MS_PER_DAY, to_epoch_day
from cheatsift.operators.labels import (
    filter_valid_entries,
    with_date_listed,
    with_label,
)
from cheatsift.operators.ordered import with_running_totals
from cheatsift.operators.sessions import USABLE, sessionize, usable
from cheatsift.runtime import broadcast_if_small, materialize


def deduplicate_cases(plugin_list: DataFrame) -> DataFrame:
    """Return one row per listed player and date, with its entry count."""
    return (
        filter_valid_entries(plugin_list)
        .groupBy(*SESSION_KEY)
        .agg(F.count("*").alias("n_entries"))
    )


def group_players_by_date(plugin_list: DataFrame) -> DataFrame:
    """Collect each date's distinct listed players into a sorted array for reporting.

    Row size grows with the number of players per date. Labelling joins the flat list instead.
    """
    cases = deduplicate_cases(plugin_list)
    return cases.groupBy("d").agg(
        F.sum("n_entries").alias("n_entries"),
        F.count("*").alias("n_players"),
        F.sort_array(F.collect_list("player")).alias("players"),
    )


def build_session_funnel(
    sessions: DataFrame, plugin_list: DataFrame, log_format: LogFormat
) -> DataFrame:
    """Count the sessions that reach each validation and labelling stage, per date."""
    duration = F.col("duration_h")
    is_usable = F.col("status") == USABLE
    per_date = (
        with_label(sessions, plugin_list)
        .groupBy("d")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.count("*").alias("n_sessions"),
            F.count(duration).alias("n_balanced"),
            F.count_if(duration < 0).alias("n_negative"),
            F.count_if(duration == 0).alias("n_zero"),
            F.count_if(is_usable).alias("n_usable"),
            F.count_if(is_usable & (F.col("label") == PLUGIN_LABEL)).alias("n_plugin"),
        )
    )
    return with_date_listed(per_date, plugin_list, log_format)


def get_case_outcomes(sessions: DataFrame, plugin_list: DataFrame) -> DataFrame:
    """Return each listed player and date with its session status, or why no session matches."""
    sessions = materialize(sessions.select(*SESSION_KEY, "status", "n_events"))
    cases = deduplicate_cases(plugin_list)
    players_in_log = (
        cases.select("player")
        .distinct()
        .join(sessions.select("player").distinct(), "player", "left_semi")
        .withColumn("elsewhere", F.lit("other_dates_only"))
    )
    return (
        cases.join(sessions, SESSION_KEY, "left")
        .join(broadcast_if_small(players_in_log), "player", "left")
        .select(
            *SESSION_KEY,
            "n_entries",
            F.coalesce("status", "elsewhere", F.lit("unknown_player")).alias("outcome"),
            F.zeroifnull("n_events").alias("n_events"),
        )
    )


def build_offender_history(sessions: DataFrame, plugin_list: DataFrame) -> DataFrame:
    """Summarise each listed player's offences on valid dates and count their sessions.

    Sessions are counted in total and after the last offence. Both join inputs have at most one row
    per player and date, so group size is bounded by the number of dates.
    """
    offences = (
        filter_valid_entries(plugin_list)
        .select(*SESSION_KEY, to_epoch_day(F.col("d")).alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    # Gaps and islands: day minus row number is constant across consecutive days.
    streak_id = F.col("day") - F.row_number().over(
        Window.partitionBy("player").orderBy("day")
    )
    offender_stats = (
        offences.withColumn("streak", streak_id)
        .groupBy("player", "streak")
        .agg(
            F.count("*").alias("n"), F.min("d").alias("first"), F.max("d").alias("last")
        )
        .groupBy("player")
        .agg(
            F.sum("n").alias("n_days"),
            F.min("first").alias("first_d"),
            F.max("last").alias("last_d"),
            F.max("n").alias("longest_streak"),
        )
    )
    return (
        offender_stats.join(sessions.select(*SESSION_KEY), "player", "left")
        .groupBy(*offender_stats.columns)
        .agg(
            F.count("d").alias("n_sessions"),
            F.count_if(F.col("d") > F.col("last_d")).alias("n_sessions_after"),
        )
    )


def compute_report_delays(plugin_list: DataFrame) -> DataFrame:
    """Count cases by days until their first report, with the cumulative share reported."""
    first_reports = (
        filter_valid_entries(plugin_list)
        .groupBy(*SESSION_KEY)
        .agg(
            F.floor(F.min(F.unix_millis("listed_at")) / MS_PER_DAY).alias("report_day")
        )
    )
    delays = (
        first_reports.groupBy(
            (F.col("report_day") - to_epoch_day(F.col("d"))).alias("delay_days")
        )
        .agg(F.count("*").alias("n_cases"))
        .where(F.col("delay_days").isNotNull())
    )
    cumulative_share = F.col("n_cases_running") / F.col("n_cases_total")
    return with_running_totals(delays, [], ["delay_days"], ["n_cases"]).select(
        "delay_days", "n_cases", cumulative_share.alias("share_reported")
    )


def build_prevalence_rollup(events: DataFrame, plugin_list: DataFrame) -> DataFrame:
    """Aggregate plugin sessions, players and hours by server and date, by each alone, and overall.

    A session is attributed to the server of its earliest event.
    """
    first_server = F.min_by("server", F.struct("ms", "line_id")).alias("server")
    sessions = with_label(usable(sessionize(events, first_server)), plugin_list)

    def grouping_set(level: str, *group_cols: str) -> Column:
        keys = (
            (F.col(key) if key in group_cols else F.lit("ALL")).alias(key)
            for key in ("server", "d")
        )
        return F.struct(F.lit(level).alias("level"), *keys)

    grouping_sets = F.array(
        grouping_set("server_date", "server", "d"),
        grouping_set("server", "server"),
        grouping_set("date", "d"),
        grouping_set("total"),
    )
    is_plugin = F.col("label") == PLUGIN_LABEL
    per_player = (
        sessions.select("player", "label", "online_s", F.inline(grouping_sets))
        .groupBy("level", "server", "d", "player")
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_plugin).alias("n_plugin"),
            F.sum("online_s").alias("online_s"),
            F.sum(F.when(is_plugin, F.col("online_s")).otherwise(0)).alias("plugin_s"),
        )
    )
    return per_player.groupBy("level", "server", "d").agg(
        F.sum("n").alias("n_sessions"),
        F.sum("n_plugin").alias("n_plugin_sessions"),
        F.count("*").alias("n_players"),
        F.count_if(F.col("n_plugin") > 0).alias("n_plugin_players"),
        (F.sum("plugin_s") / F.sum("online_s")).alias("plugin_hours_share"),
    )
