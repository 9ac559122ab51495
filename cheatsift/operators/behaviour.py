"""Sequence and timing signals of scripted play that hourly rates cannot capture."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cheatsift.conventions import ACTION, ORDINARY_LABEL, PLUGIN_LABEL, SESSION_KEY
from cheatsift.functions import vectors
from cheatsift.operators.catalog import Catalog
from cheatsift.operators.features import count_labels
from cheatsift.operators.labels import with_label
from cheatsift.operators.ordered import with_neighbours
from cheatsift.operators.sessions import sessionize, usable
from cheatsift.runtime import materialize, materialize_as_parquet

_STEP_COLUMNS = ["first", "second", "third"]


def compute_behaviour_shifts(examples: DataFrame) -> DataFrame:
    """Compute the cosine similarity of each unit vector to the same player's previous one.

    A player has one session per date, so the number of dates bounds each window partition.
    """
    player_window = Window.partitionBy("player").orderBy("d")
    lag_columns = {
        f"prev_{name}": F.lag(name).over(player_window)
        for name in ("d", "label", "features")
    }
    similarity = vectors.dot(F.col("features"), F.col("prev_features"))
    return (
        examples.withColumns(lag_columns)
        .where(F.col("prev_d").isNotNull())
        .select(
            *SESSION_KEY,
            "prev_d",
            "label",
            "prev_label",
            similarity.alias("similarity"),
        )
    )


def _gap_histogram(events: DataFrame) -> DataFrame:
    """Return the count ``n`` of each ``gap_s`` between consecutive actions, per usable session.

    Only the distinct seconds with an action are collected, so a session's duration bounds the array
    size regardless of its event count. Each additional action in the same second is a gap of 0.
    """
    action_second = F.when(F.col("direction") == ACTION, F.expr("ms DIV 1000"))
    sessions = sessionize(
        events, F.sort_array(F.collect_set(action_second)).alias("seconds")
    )
    n_actions = F.col("n_events") - F.col("n_login") - F.col("n_logout")
    adjacent_pairs = F.arrays_zip("seconds", F.slice("seconds", 2, F.size("seconds")))
    intervals = (
        usable(sessions)
        .withColumn("n_further", n_actions - F.size("seconds"))
        .select(
            *SESSION_KEY,
            "n_further",
            F.inline(adjacent_pairs).alias("second", "next_second"),
        )
    )
    # The last second has no successor, so its row is reused to count the zero-length gaps.
    n = F.when(F.col("next_second").isNull(), F.col("n_further")).otherwise(1)
    gap = F.zeroifnull(F.col("next_second") - F.col("second"))
    return (
        intervals.where(n > 0)
        .groupBy(*SESSION_KEY, gap.alias("gap_s"))
        .agg(F.sum(n).alias("n"))
    )


def compute_timing_regularity(events: DataFrame, plugin_list: DataFrame) -> DataFrame:
    """Measure the regularity of action gaps per usable session, excluding logins and logouts."""
    gap, n = F.col("gap_s"), F.col("n")
    gap_stats = (
        _gap_histogram(events)
        .groupBy(*SESSION_KEY)
        .agg(
            F.sum(n).alias("n_gaps"),
            (F.sum(n * gap) / F.sum(n)).alias("mean_gap_s"),
            (F.sum(n * gap * gap) / F.sum(n)).alias("mean_square"),
            F.max_by(gap, F.struct(n, -gap)).alias("modal_gap_s"),
            (F.max(n) / F.sum(n)).alias("modal_share"),
        )
        .where(F.col("n_gaps") >= 2)
    )
    mean = F.col("mean_gap_s")
    stddev = F.sqrt(F.greatest(F.col("mean_square") - mean * mean, F.lit(0.0)))
    return with_label(gap_stats, plugin_list).select(
        *SESSION_KEY,
        "label",
        "n_gaps",
        "mean_gap_s",
        F.try_divide(stddev, mean).alias("variation"),
        "modal_gap_s",
        "modal_share",
    )


def mine_sequence_patterns(
    events: DataFrame,
    plugin_list: DataFrame,
    catalog: Catalog,
    min_support_pct: int = 1,
) -> DataFrame:
    """Find action trigrams present in at least ``min_support_pct`` percent of plugin sessions."""
    required_columns = [*SESSION_KEY, "ms", "line_id", "slot", "direction", "online_s"]
    events = materialize_as_parquet(events.select(required_columns), "events")
    sessions = with_label(sessionize(events), plugin_list)
    sessions = materialize(sessions.select(*SESSION_KEY, "label", "status", "n_events"))
    labels = usable(sessions).select(*SESSION_KEY, "label")
    label_counts = count_labels(labels)

    def deduplicate_trigrams(trigrams: DataFrame) -> DataFrame:
        return (
            trigrams.dropna(subset="third")
            .select(*SESSION_KEY, "label", *_STEP_COLUMNS)
            .distinct()
        )

    actions = events.where(F.col("direction") == ACTION)
    session_trigrams = with_neighbours(
        actions.select(*SESSION_KEY, "ms", "line_id", F.col("slot").alias("first")),
        keys=SESSION_KEY,
        order=["ms", "line_id"],
        neighbours={"second": ("first", 1), "third": ("first", 2)},
        then=deduplicate_trigrams,
        only=labels,
        sizes=sessions.select(*SESSION_KEY, F.col("n_events").alias("count")),
    )

    n_plugin = F.col("n_plugin")
    n_ordinary = F.col("n_ordinary")
    patterns = (
        session_trigrams.groupBy(*_STEP_COLUMNS)
        .agg(
            F.count_if(F.col("label") == PLUGIN_LABEL).alias("n_plugin"),
            F.count_if(F.col("label") == ORDINARY_LABEL).alias("n_ordinary"),
        )
        .where(
            (n_plugin >= 1)
            & (n_plugin * 100 >= label_counts[PLUGIN_LABEL] * min_support_pct)
        )
    )
    for step in _STEP_COLUMNS:
        patterns = catalog.name_slots(patterns, step, f"{step}_op")
    base_rate = F.try_divide(
        F.lit(label_counts[PLUGIN_LABEL]), F.lit(sum(label_counts.values()))
    )
    lift = F.try_divide(n_plugin / (n_plugin + n_ordinary), base_rate).alias("lift")
    return patterns.select(
        *(f"{step}_op" for step in _STEP_COLUMNS), n_plugin, n_ordinary, lift
    )
