"""Jobs that export individual stages of the log-to-features pipeline."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cheatsift.conventions import (
    DEFAULT_LOG_FORMAT,
    PLUGIN_LABEL,
    SESSION_KEY,
    LogFormat,
)
from cheatsift.operators import libsvm
from cheatsift.operators.catalog import Catalog, load_catalog
from cheatsift.operators.features import build_rate_features
from cheatsift.operators.labels import with_date_listed, with_label
from cheatsift.operators.parsing import (
    EVENT,
    EVENT_FIELDS,
    classify_lines,
    parse_events,
    get_rejected_lines,
)
from cheatsift.operators.sessions import (
    balanced,
    sessionize,
    sessionize_with_counts,
    usable,
)
from cheatsift.runtime import run_concurrently, create_local_df, materialize, union_all
from cheatsift.sinks import text
from cheatsift.sinks.parquet import write_table
from cheatsift.sources import raw

logger = logging.getLogger(__name__)


class UnlistedDatesError(ValueError):
    """Raised when sessions fall on dates not covered by the plugin list."""


@dataclass(frozen=True)
class _Audit:
    select: Callable[[DataFrame], DataFrame]
    with_duration: bool


AUDITS = {
    "total": _Audit(lambda sessions: sessions, with_duration=False),
    "valid": _Audit(balanced, with_duration=False),
    "valid_duration": _Audit(balanced, with_duration=True),
    "valid_duration_positive": _Audit(usable, with_duration=True),
}


def export_features(
    spark: SparkSession,
    inputs: raw.RawInputs,
    out_dir: str,
    *,
    n_files: text.FileCount = text.DEFAULT_FILES,
    strict_dates: bool = False,
    plugin_label: float = PLUGIN_LABEL,
    log_format: LogFormat = DEFAULT_LOG_FORMAT,
) -> DataFrame:
    """Write every usable session's label and hourly rates to ``features`` as LibSVM text.

    Returns the same rows with their player and date, which the LibSVM format cannot store.
    """
    catalog = load_catalog(raw.read_op_lookup_csv(spark, inputs.op_lookup), log_format)
    plugin_list = raw.read_plugin_list_csv(spark, inputs.plugin_list)
    events = parse_events(raw.read_log_text(spark, inputs.logs), catalog)
    sessions = usable(sessionize_with_counts(events, catalog))

    features = materialize(
        build_rate_features(with_label(sessions, plugin_list, plugin_label))
    )
    check_dates_listed(features, plugin_list, log_format, strict_dates)
    text.write_libsvm(features, catalog.width, f"{out_dir}/features", n_files)
    return features


def check_dates_listed(
    sessions: DataFrame, plugin_list: DataFrame, log_format: LogFormat, strict: bool
) -> None:
    """Warn about session dates missing from the plugin list, or raise if ``strict`` is set."""
    dates = with_date_listed(sessions.select("d").distinct(), plugin_list, log_format)
    if unlisted := sorted(
        row.d for row in dates.where(~F.col("date_listed")).collect()
    ):
        if strict:
            raise UnlistedDatesError(f"The plugin list lacks the dates {unlisted}")
        logger.warning(
            "The plugin list lacks %s; all their sessions count as ordinary.", unlisted
        )


def export_audits(
    spark: SparkSession,
    logs_path: str,
    op_lookup_path: str,
    out_dir: str,
    *,
    audits: Collection[str] = tuple(AUDITS),
    n_files: text.FileCount = text.DEFAULT_FILES,
    log_format: LogFormat = DEFAULT_LOG_FORMAT,
) -> DataFrame:
    """Write the sessions that pass each selected validation stage to a folder named after it.

    Returns ``audit``, ``player``, ``d`` and ``duration_h``, read back from the output.
    """
    if unknown := set(audits) - set(AUDITS):
        raise ValueError(
            f"Unknown audits {sorted(unknown)}; choose from {list(AUDITS)}"
        )
    if not audits:
        return create_local_df(
            spark, [], "audit string, player string, d string, duration_h double"
        )

    catalog = load_catalog(raw.read_op_lookup_csv(spark, op_lookup_path), log_format)
    events = parse_events(raw.read_log_text(spark, logs_path), catalog)
    sessions = materialize(
        sessionize(events).select(*SESSION_KEY, "duration_h", "status")
    )

    def export_audit(name: str) -> DataFrame:
        audit, path = AUDITS[name], f"{out_dir}/{name}"
        write_fn = (
            text.write_session_durations
            if audit.with_duration
            else text.write_session_keys
        )
        write_fn(audit.select(sessions), path, n_files)
        exported_df = text.read_session_lines(spark, path, audit.with_duration)
        return exported_df.select(F.lit(name).alias("audit"), "*")

    return union_all(
        run_concurrently(
            spark, export_audit, [name for name in AUDITS if name in audits]
        )
    )


def write_events(log_df: DataFrame, catalog: Catalog, out_dir: str) -> DataFrame:
    """Write parsed events to ``events``, partitioned by date, and return the saved table."""
    events = parse_events(log_df, catalog).select("line_id", "server", *EVENT_FIELDS)
    return write_table(events, f"{out_dir}/events", "d")


def quarantine_rejects(log_df: DataFrame, catalog: Catalog, out_dir: str) -> DataFrame:
    """Write lines that do not parse into events to ``quarantine``, partitioned by reason.

    Raises if the event and quarantined row counts do not add up to the input line count.
    """
    observation = Observation()
    outcomes = classify_lines(log_df, catalog).observe(
        observation, F.count_if(F.col("outcome") == EVENT).alias("n_events")
    )
    rejects = write_table(
        get_rejected_lines(outcomes), f"{out_dir}/quarantine", "reason"
    )

    n_lines = log_df.count()
    n_events = observation.get["n_events"]
    n_rejects = rejects.count()
    if n_events + n_rejects != n_lines:
        raise RuntimeError(
            f"{n_lines} lines gave {n_events} events and {n_rejects} rejects"
        )
    logger.info("%d lines gave %d events and %d rejects.", n_lines, n_events, n_rejects)
    return rejects


def load_saved_features(
    lines: DataFrame, out_dir: str, width: int = libsvm.SAVED_WIDTH
) -> DataFrame:
    """Parse LibSVM lines into examples. Invalid lines are written to ``malformed`` and counted."""
    parsed_df = libsvm.parse_lines(lines, width)
    line_if_malformed = F.when(F.col("reason").isNotNull(), F.col("line"))
    parsed_df = materialize(parsed_df.withColumn("line", line_if_malformed))

    malformed_df = write_table(
        libsvm.get_malformed_lines(parsed_df), f"{out_dir}/malformed"
    )
    if counts := dict(malformed_df.groupBy("reason").count().collect()):
        logger.warning(
            "Set aside %d malformed feature lines: %s", sum(counts.values()), counts
        )
    return libsvm.to_dense_examples(parsed_df, width)
