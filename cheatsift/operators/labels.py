"""Session labelling from the list of known plugin users.

Dates and players are matched as raw strings. The list grows over time, so no broadcast is forced.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cheatsift.conventions import ORDINARY_LABEL, PLUGIN_LABEL, SESSION_KEY, LogFormat
from cheatsift.functions.log_line import is_date_text


def filter_valid_entries(plugin_list: DataFrame) -> DataFrame:
    """Keep rows with a non-null player and date, including duplicates."""
    return plugin_list.where(F.col("player").isNotNull() & F.col("d").isNotNull())


def with_label(
    sessions: DataFrame, plugin_list: DataFrame, plugin_label: float = PLUGIN_LABEL
) -> DataFrame:
    """Add ``label``: ``plugin_label`` for listed sessions, otherwise the opposite label."""
    cases = filter_valid_entries(plugin_list).select(*SESSION_KEY).distinct()
    labelled = sessions.join(
        cases.withColumn("label", F.lit(plugin_label)), SESSION_KEY, "left"
    )
    return labelled.withColumn(
        "label", F.coalesce("label", F.lit(ORDINARY_LABEL - plugin_label))
    )


def with_date_listed(
    df: DataFrame, plugin_list: DataFrame, log_format: LogFormat
) -> DataFrame:
    """Add ``date_listed``: whether the plugin list has any entry for the row's date.

    A date without entries has not been reviewed yet, so its labels are not meaningful. Only date
    strings that can appear in a log timestamp are broadcast, and there are at most 10,000 of those.
    """
    listed_dates = (
        filter_valid_entries(plugin_list)
        .where(is_date_text(F.col("d"), log_format.year))
        .select("d", F.lit(True).alias("date_listed"))
        .distinct()
    )
    return df.join(F.broadcast(listed_dates), "d", "left").fillna(
        False, ["date_listed"]
    )
