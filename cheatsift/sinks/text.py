"""Plain-text outputs: LibSVM features and session audits.

Each output is written to ``n_files`` files, five by default. ``"auto"`` picks a file count that
limits each file, and so each write task, to about 512 MiB. This triggers a row count, so the input
should already be materialized.
"""

import math
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cheatsift.conventions import SESSION_KEY
from cheatsift.sinks.ownership import create_overwrite_writer

FileCount = int | Literal["auto"]

DEFAULT_FILES = 5
MAX_FILE_BYTES = 512 * 2**20

_LIBSVM_ENTRY_BYTES = 12
_AUDIT_LINE_BYTES = 48

# Audit lines are "(player,date)" or "((player,date),hours)". Player IDs never contain commas.
_KEY_LINE = r"\A\(([^,]*),([^,]*)\)()\z"
_DURATION_LINE = r"\A\(\(([^,]*),([^,]*)\),([^,]*)\)\z"


def _resolve_file_count(
    n_files: FileCount, rows: DataFrame, bytes_per_line: int
) -> int:
    if n_files != "auto":
        return n_files
    return max(1, math.ceil(rows.count() * bytes_per_line / MAX_FILE_BYTES))


def write_libsvm(
    features: DataFrame, width: int, path: str, n_files: FileCount = DEFAULT_FILES
) -> None:
    """Write each session's label and all ``width`` ``index:value`` pairs, including zeros."""
    n_files = _resolve_file_count(n_files, features, width * _LIBSVM_ENTRY_BYTES)
    examples = features.repartition(n_files, *SESSION_KEY).select(
        "label", array_to_vector("features").alias("features")
    )
    create_overwrite_writer(examples, path).format("libsvm").save(path)


def write_session_keys(
    sessions: DataFrame, path: str, n_files: FileCount = DEFAULT_FILES
) -> None:
    """Write one session key per line, in no particular order."""
    n_files = _resolve_file_count(n_files, sessions, _AUDIT_LINE_BYTES)
    lines = sessions.select(F.format_string("(%s,%s)", *SESSION_KEY).alias("line"))
    create_overwrite_writer(lines.repartition(n_files, "line"), path).text(path)


def write_session_durations(
    sessions: DataFrame, path: str, n_files: FileCount = DEFAULT_FILES
) -> None:
    """Write one line per session, sorted by descending duration across files in name order."""
    n_files = _resolve_file_count(n_files, sessions, _AUDIT_LINE_BYTES)
    sort_cols = [F.desc("duration_h"), *SESSION_KEY]
    lines = (
        sessions.repartitionByRange(n_files, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(
            F.format_string("((%s,%s),%s)", *SESSION_KEY, "duration_h").alias("line")
        )
    )
    create_overwrite_writer(lines, path).text(path)


def read_session_lines(
    spark: SparkSession, path: str, with_duration: bool
) -> DataFrame:
    """Parse audit files into ``player``, ``d`` and ``duration_h`` (null for key-only audits)."""
    pattern = _DURATION_LINE if with_duration else _KEY_LINE
    player, date, hours = (
        F.regexp_extract("value", pattern, group) for group in (1, 2, 3)
    )
    return spark.read.text(path).select(
        player.alias("player"),
        date.alias("d"),
        hours.try_cast("double").alias("duration_h"),
    )
