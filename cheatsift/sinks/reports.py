"""Metric reports, partitioned by model and run::

    model=svm/run_stamp=20160301120000/report=metrics/   one CSV file: metric, value
    model=svm/run_stamp=20160301120000/report=curves/    Parquet, one row per threshold

A model name or run stamp that is not a safe directory name is replaced by its MD5 digest.
"""

import hashlib
import re
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cheatsift.operators.curves import (
    compute_curve_areas,
    compute_curve_points,
    compute_threshold_curve,
)
from cheatsift.operators.evaluation import compute_prediction_metrics
from cheatsift.operators.verdicts import RUN_KEY
from cheatsift.runtime import materialize
from cheatsift.sinks.ownership import create_overwrite_writer
from cheatsift.sources.files import Folder

# Map metric columns to the names used in report files.
SCORE_METRICS = {"auc": "AUC", "aupr": "AUPR"}
PREDICTION_METRICS = {
    "accuracy": "accuracy",
    "precision": "precision",
    "recall": "recall",
    "f1_measure": "f1Measure",
}

_SAFE_NAME_PATTERN = "[0-9A-Za-z][0-9A-Za-z_-]{0,99}"
_CURVE_SCHEMA = "threshold double, tp bigint, fp bigint, precision double, recall double, f_measure double"


def resolve_run_stamp(run_stamp: str | None) -> str:
    """Validate and return the run stamp, defaulting to the current UTC time as yyyyMMddHHmmss."""
    if run_stamp is None:
        return datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S")
    if not re.fullmatch(_SAFE_NAME_PATTERN, run_stamp):
        raise ValueError(
            f"The run stamp {run_stamp!r} does not match {_SAFE_NAME_PATTERN}"
        )
    return run_stamp


def _folder_name(name: str) -> str:
    return (
        name
        if re.fullmatch(_SAFE_NAME_PATTERN, name)
        else hashlib.md5(name.encode()).hexdigest()
    )


def _folder_name_column(column: str) -> Column:
    name = F.col(column)
    return F.when(name.rlike(rf"\A{_SAFE_NAME_PATTERN}\z"), name).otherwise(F.md5(name))


class ReportStore:
    """Reads and writes reports. A write overwrites only the partitions of its models and runs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def write_scores(self, scores: DataFrame) -> DataFrame:
        """Write curves, AUC and AUPR per ``run_stamp`` and ``model``. Return the two metrics."""
        points = materialize(compute_curve_points(scores, RUN_KEY))
        self._writer(compute_threshold_curve(points, RUN_KEY), "curves").parquet(
            self._path
        )
        return self._write_metrics(compute_curve_areas(points, RUN_KEY), SCORE_METRICS)

    def write_predictions(self, predictions: DataFrame) -> DataFrame:
        """Write and return accuracy, precision, recall and F1 per ``run_stamp`` and ``model``."""
        return self._write_metrics(
            compute_prediction_metrics(predictions, RUN_KEY), PREDICTION_METRICS
        )

    def is_finished(self, model: str, run_stamp: str) -> bool:
        """Return whether a report is complete. Its single metrics file is written last."""
        return Folder(self._spark, self._folder(model, run_stamp, "metrics")).has(
            "*.csv"
        )

    def read_metrics(self, model: str, run_stamp: str) -> DataFrame:
        """Read one report's metrics as ``model``, ``metric`` and ``value``."""
        path = self._folder(model, run_stamp, "metrics")
        metrics = self._spark.read.csv(path, "metric string, value double", header=True)
        return metrics.select(F.lit(model).alias("model"), "metric", "value")

    def read_curves(self, model: str, run_stamp: str) -> DataFrame:
        """Read one report's threshold curves."""
        path = self._folder(model, run_stamp, "curves")
        return self._spark.read.schema(_CURVE_SCHEMA).parquet(path)

    def _folder(self, model: str, run_stamp: str, report_type: str) -> str:
        run_partition = (
            f"model={_folder_name(model)}/run_stamp={_folder_name(run_stamp)}"
        )
        return f"{self._path}/{run_partition}/report={report_type}"

    def _write_metrics(self, df: DataFrame, metric_names: dict[str, str]) -> DataFrame:
        # Each report is one input row, so its metrics stay in one task and are written to one file.
        df = materialize(df)
        metrics = df.withColumnsRenamed(metric_names).unpivot(
            RUN_KEY, list(metric_names.values()), "metric", "value"
        )
        self._writer(metrics, "metrics").csv(self._path, header=True)
        return df

    def _writer(self, df: DataFrame, report_type: str) -> DataFrameWriter:
        partition_cols = {key: _folder_name_column(key) for key in RUN_KEY} | {
            "report": F.lit(report_type)
        }
        return (
            create_overwrite_writer(df.withColumns(partition_cols), self._path)
            .partitionBy("model", "run_stamp", "report")
            .option("partitionOverwriteMode", "dynamic")
        )
