"""Main detection job: build features from raw logs, train classifiers and write their reports.

The output folder is shared by all runs::

    runs/<stamp>/sessions/       usable sessions with op counts and labels (Parquet)
    runs/<stamp>/slots.json      op code for each feature slot
    runs/<stamp>/features/       hourly op rates per session (LibSVM text)
    runs/<stamp>/class_counts/   label counts in the training and test sets (CSV)
    reports/model=<name>/run_stamp=<stamp>/
    past_scores.parquet/, past_predictions.parquet/   test set predictions, by run and model

Rerunning with the same run stamp reuses completed outputs and rewrites the rest.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cheatsift.conventions import (
    DEFAULT_LOG_FORMAT,
    ORDINARY_LABEL,
    PLUGIN_LABEL,
    SESSION_KEY,
    LogFormat,
)
from cheatsift.jobs.exports import check_dates_listed, load_saved_features
from cheatsift.jobs.history import RunHistory
from cheatsift.models.classifiers import DEFAULT_CLASSIFIERS, SCORE, Classifier
from cheatsift.models.training_data import Split
from cheatsift.operators.catalog import load_catalog
from cheatsift.operators.features import (
    build_labelled_sessions,
    normalize,
    build_rate_features,
    build_unit_features,
)
from cheatsift.operators.libsvm import SAVED_WIDTH
from cheatsift.operators.parsing import parse_events
from cheatsift.runtime import run_concurrently, create_local_df, union_all
from cheatsift.sinks.ownership import create_overwrite_writer
from cheatsift.sinks.parquet import write_table
from cheatsift.sinks.reports import ReportStore, resolve_run_stamp
from cheatsift.sinks.slots import pin_slots
from cheatsift.sinks.text import DEFAULT_FILES, FileCount, write_libsvm
from cheatsift.sources import raw
from cheatsift.sources.files import Folder

logger = logging.getLogger(__name__)

_SESSIONS_SCHEMA = (
    "player string, d string, label double, duration_h double, counts array<bigint>"
)
_CLASS_COUNTS_SCHEMA = "split string, label double, n_sessions bigint, share double"
_SUMMARY_SCHEMA = (
    "model string, metric string, value double, n_train bigint, n_test bigint"
)


class RunOutput:
    """Manage the outputs of a single run within the shared output folder."""

    def __init__(
        self, spark: SparkSession, out_dir: str, run_stamp: str | None = None
    ) -> None:
        self.spark = spark
        self.stamp = resolve_run_stamp(run_stamp)
        self.folder = f"{out_dir}/runs/{self.stamp}"
        self.reports = ReportStore(spark, f"{out_dir}/reports")

    def unfinished(self, output_name: str) -> str | None:
        """Return the output's path if it is missing or incomplete, otherwise None."""
        path = f"{self.folder}/{output_name}"
        if Folder(self.spark, path).is_finished():
            logger.info("Reusing %s", path)
            return None
        return path

    def report(self, classifier: Classifier, predictions: DataFrame) -> None:
        """Write evaluation metrics for a classifier's test set predictions."""
        report_df = predictions.withColumns(
            {"run_stamp": F.lit(self.stamp), "model": F.lit(classifier.name)}
        )
        if classifier.answer_column == SCORE:
            self.reports.write_scores(report_df)
        else:
            self.reports.write_predictions(report_df)

    def compare(
        self,
        classifiers: Sequence[Classifier],
        split: Split,
        history: RunHistory | None = None,
    ) -> DataFrame:
        """Write class counts and any missing reports, then return metrics for all classifiers.

        Models are fitted concurrently because each fit leaves the cluster idle between iterations.
        If ``history`` is given, predictions are saved there first and read back for the reports.
        """
        self._report_class_counts(split)
        if not (split.train.has_both_labels and split.test.size):
            logger.warning(
                "Nothing is trained: a label or the whole test side is missing."
            )
            return create_local_df(self.spark, [], _SUMMARY_SCHEMA)

        pending = [
            c for c in classifiers if not self.reports.is_finished(c.name, self.stamp)
        ]
        predict_fn = (
            partial(history.answers, self.stamp) if history else Classifier.test
        )
        with split.train.cached() as train:
            cached_split = replace(split, train=train)
            run_concurrently(
                self.spark,
                lambda c: self.report(c, predict_fn(c, cached_split)),
                pending,
            )
        metrics = union_all(
            self.reports.read_metrics(c.name, self.stamp) for c in classifiers
        )
        sizes = {"n_train": split.train.size, "n_test": split.test.size}
        return metrics.withColumns(
            {name: F.lit(n).cast("bigint") for name, n in sizes.items()}
        )

    def _report_class_counts(self, split: Split) -> None:
        for name, subset in (("Train", split.train), ("Test", split.test)):
            counts = subset.counts
            logger.info(
                "%s: %d plugin users, %d ordinary",
                name,
                counts[PLUGIN_LABEL],
                counts[ORDINARY_LABEL],
            )
        if path := self.unfinished("class_counts"):
            counts_df = create_local_df(
                self.spark, split.class_counts, _CLASS_COUNTS_SCHEMA
            )
            create_overwrite_writer(counts_df.coalesce(1), path).csv(path, header=True)


def run_detection(
    spark: SparkSession,
    inputs: raw.RawInputs,
    out_dir: str,
    run_stamp: str | None = None,
    *,
    classifiers: Sequence[Classifier] = DEFAULT_CLASSIFIERS,
    n_files: FileCount = DEFAULT_FILES,
    strict_dates: bool = False,
    log_format: LogFormat = DEFAULT_LOG_FORMAT,
) -> DataFrame:
    """Parse the logs once, save the features, then train and evaluate each classifier.

    Returns ``model``, ``metric``, ``value``, ``n_train`` and ``n_test``, read from the reports.
    """
    run = RunOutput(spark, out_dir, run_stamp)
    catalog = load_catalog(raw.read_op_lookup_csv(spark, inputs.op_lookup), log_format)
    plugin_list = raw.read_plugin_list_csv(spark, inputs.plugin_list)
    pin_slots(Folder(spark, run.folder), catalog)

    if path := run.unfinished("sessions"):
        events = parse_events(raw.read_log_text(spark, inputs.logs), catalog)
        labelled_df = build_labelled_sessions(events, catalog, plugin_list)
        write_table(
            labelled_df.select(*SESSION_KEY, "label", "duration_h", "counts"), path
        )
    sessions = spark.read.schema(_SESSIONS_SCHEMA).parquet(f"{run.folder}/sessions")

    check_dates_listed(sessions, plugin_list, log_format, strict_dates)
    if path := run.unfinished("features"):
        write_libsvm(build_rate_features(sessions), catalog.width, path, n_files)
    split = Split.of(build_unit_features(sessions), catalog.width)
    return run.compare(classifiers, split, RunHistory(spark, out_dir))


def retrain(
    lines: DataFrame,
    out_dir: str,
    run_stamp: str | None = None,
    *,
    classifiers: Sequence[Classifier] = DEFAULT_CLASSIFIERS,
    width: int = SAVED_WIDTH,
) -> DataFrame:
    """Train and evaluate the classifiers on saved LibSVM lines (``example_id``, ``line``).

    Returns the same columns as :func:`run_detection`.
    """
    run = RunOutput(lines.sparkSession, out_dir, run_stamp)
    examples = normalize(load_saved_features(lines, run.folder, width))
    return run.compare(classifiers, Split.of(examples, width, keys=["example_id"]))
