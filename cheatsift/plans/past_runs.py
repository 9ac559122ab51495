"""Queries on the stored test-set scores and predictions of past runs.

The standard reports count every stored row, as those runs did. The other queries deduplicate first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cheatsift.operators import curves, evaluation, verdicts
from cheatsift.operators.verdicts import RUN_KEY, deduplicate_model_outputs
from cheatsift.runtime import scratch_folder
from cheatsift.sinks.reports import ReportStore
from cheatsift.sources.tables import DataDir, read_table


def score_metrics_report(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write the ROC and precision-recall curves and their AUCs per model and run."""
    return _get_report_store(spark, out_dir).write_scores(_scores(spark, data_dir))


def prediction_metrics_report(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write accuracy, precision, recall and F1 per model and run."""
    return _get_report_store(spark, out_dir).write_predictions(
        _read_predictions(spark, data_dir)
    )


def threshold_curves(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute precision, recall and F-measure at every distinct score per model and run."""
    return curves.compute_threshold_curve(
        curves.compute_curve_points(_scores(spark, data_dir), RUN_KEY), RUN_KEY
    )


def approx_score_areas(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Downsample the ROC curve to at most 1,002 points per model and run, for dashboards."""
    points = curves.compute_coarse_curve_points(_scores(spark, data_dir), RUN_KEY)
    return curves.downsample_roc_curves(points, RUN_KEY)


def ban_threshold_choice(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Select thresholds that maximize plugin recall at precision targets of 80, 90 and 99%."""
    points = curves.compute_curve_points(
        deduplicate_model_outputs(_scores(spark, data_dir)), RUN_KEY
    )
    return curves.select_ban_thresholds(points, RUN_KEY)


def plugin_class_metrics_by_date(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute plugin-class confusion counts and rates per date, which the standard metrics omit."""
    return evaluation.compute_plugin_metrics(
        deduplicate_model_outputs(_read_predictions(spark, data_dir)), [*RUN_KEY, "d"]
    )


def score_calibration(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare the logistic model's probabilities with the observed fraction of ordinary players."""
    probabilities = _scores(spark, data_dir).where(F.col("model") == "logistic")
    return evaluation.compute_calibration(
        deduplicate_model_outputs(probabilities), ["run_stamp"]
    )


def daily_top_suspects(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top 20 suspects per model and date, excluding known plugin users."""
    return verdicts.get_top_suspects(_scores(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare all models on their hard predictions, within each run and across runs."""
    return verdicts.build_leaderboard(_verdicts(spark, data_dir))


def model_disagreement(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare a run's hard-prediction models pairwise on shared sessions (McNemar's test)."""
    return verdicts.compute_model_disagreement(_read_predictions(spark, data_dir))


def ensemble_vote_verdicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the majority vote per run and session, with the models that flagged the session."""
    return verdicts.majority_vote(_verdicts(spark, data_dir))


def accusation_follow_up(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare later listing rates of flagged and unflagged players who were not yet reported."""
    plugin_list = read_table(spark, data_dir, "plugin_list")
    return verdicts.count_subsequent_reports(_verdicts(spark, data_dir), plugin_list)


def _scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "past_scores")


def _read_predictions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "past_predictions")


def _verdicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return verdicts.to_hard_predictions(
        _scores(spark, data_dir), _read_predictions(spark, data_dir)
    )


def _get_report_store(spark: SparkSession, out_dir: str | None) -> ReportStore:
    return ReportStore(
        spark, f"{out_dir or scratch_folder(spark, 'past-runs')}/reports"
    )
