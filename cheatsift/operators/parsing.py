"""Parse raw log lines into events without a shuffle, preserving the log's other columns."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cheatsift.conventions import ACTION, LOGIN, LOGOUT
from cheatsift.functions import log_line
from cheatsift.operators.catalog import Catalog
from cheatsift.runtime import with_column_no_pushdown

# The outcome of a line that is not rejected.
EVENT = "event"
EVENT_FIELDS = ["player", "d", "op", "ms"]


def with_op(log: DataFrame, timestamp_year: int | None = None) -> DataFrame:
    """Add each line's ``op``, tracked or not, and the ``call`` it was extracted from.

    If ``timestamp_year`` is set, ``op`` is null for lines without a timestamp in that year.
    """
    with_call = with_column_no_pushdown(
        log, "call", log_line.extract_first_call(timestamp_year)
    )
    return with_call.withColumn("op", log_line.op_code())


def _with_player(lines: DataFrame, catalog: Catalog, how: str) -> DataFrame:
    """Join lines to the catalog and extract ``player``.

    A parsed op always has seven digits, so the join key is cast to int, which is faster than a string.
    """
    op, log_format = F.col("op"), catalog.log_format
    direction = F.when(op == log_format.login_op, LOGIN).when(
        op == log_format.logout_op, LOGOUT
    )
    op_lookup = catalog.table.where(op.rlike(r"\A[0-9]{7}\z")).select(
        op.cast("int").alias("op_number"),
        "player_idx",
        "slot",
        direction.otherwise(ACTION).alias("direction"),
    )
    joined = lines.join(
        catalog.hint(op_lookup), op.cast("int") == F.col("op_number"), how
    )
    with_quick_field = joined.withColumn("quick_field", log_line.quick_field())
    parsed = with_column_no_pushdown(with_quick_field, "player", log_line.player())
    return parsed.drop("call", "op_number", "quick_field")


def parse_line_fields(log: DataFrame, catalog: Catalog) -> DataFrame:
    """Add nullable ``stamp``, ``op``, ``player_idx``, ``slot`` and ``player`` to every line."""
    timestamp = log_line.stamp(catalog.log_format.year)
    return _with_player(with_op(log), catalog, "left").withColumn("stamp", timestamp)


def parse_events(log: DataFrame, catalog: Catalog) -> DataFrame:
    """Parse events from the lines that have a timestamp, a tracked op and a player.

    Adds ``player``, ``op``, ``slot``, ``direction``, the date string ``d``, the epoch time ``ms``
    and ``online_s``. ``online_s`` is the event's contribution to session duration: seconds since
    midnight for a logout, the negated value for a login, and 0 otherwise. Unlike epoch times, these
    values can be summed over billions of logins without overflow.
    """
    year = catalog.log_format.year
    # The prefix filter is pushed down to the scan, which skips Parquet row groups from other years.
    lines = with_op(log.where(f"startswith(line, '{year}-')"), year)
    events = _with_player(lines, catalog, "inner").where("player IS NOT NULL")
    direction = F.col("direction")
    online_s = F.when(direction == ACTION, 0).otherwise(
        direction * log_line.seconds_of_day()
    )
    return events.withColumns(
        {
            "d": log_line.date_text(),
            "ms": log_line.epoch_millis(year),
            "online_s": online_s,
        }
    )


def parse_events_for_ops(
    log: DataFrame, catalog: Catalog, ops: Sequence[str]
) -> DataFrame:
    """Parse events for a small set of ops, using a substring prefilter to skip most other lines."""
    contains_op = reduce(
        operator.or_, (F.col("line").contains(f"|[{op}") for op in ops)
    )
    return parse_events(log.where(contains_op), catalog).where(F.col("op").isin(*ops))


def classify_lines(log: DataFrame, catalog: Catalog) -> DataFrame:
    """Add each line's ``outcome``: ``event``, or the first applicable rejection reason.

    Also adds the ``EVENT_FIELDS``, which are null for rejected lines.
    """
    line = F.col("line")
    outcome = (
        F.when(line.isNull() | (line == ""), "empty")
        .when(F.col("stamp").isNull(), "no_stamp")
        .when(F.col("op").isNull(), "no_op")
        .when(F.col("slot").isNull(), "untracked_op")
        .when(F.col("player").isNotNull(), EVENT)
        .when(log_line.has_arguments(), "too_few_fields")
        .otherwise("no_arguments")
    )
    classified = with_column_no_pushdown(
        parse_line_fields(log, catalog), "outcome", outcome
    )
    is_event = F.col("outcome") == EVENT
    return classified.select(
        *log.columns,
        "outcome",
        F.when(is_event, F.col("player")).alias("player"),
        F.when(is_event, log_line.date_text()).alias("d"),
        F.when(is_event, F.col("op")).alias("op"),
        F.when(is_event, log_line.epoch_millis(catalog.log_format.year)).alias("ms"),
    )


def get_rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`classify_lines`, with their ``reason``."""
    rejected = classified.where(F.col("outcome") != EVENT).drop(*EVENT_FIELDS)
    return rejected.withColumnRenamed("outcome", "reason")
