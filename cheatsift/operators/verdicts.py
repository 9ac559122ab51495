"""Compare and ensemble stored model outputs across models and runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cheatsift.conventions import ORDINARY_LABEL, PLUGIN_LABEL, SESSION_KEY
from cheatsift.functions.scalars import is_finite, is_label, format_utc_timestamp
from cheatsift.operators.evaluation import (
    accuracy,
    compute_confusion_counts,
    confusion_total,
    filter_valid_predictions,
)

RUN_KEY = ["run_stamp", "model"]

# Decision threshold per scoring model. Scores above it are classified as ordinary.
CLEARING_SCORES = {"svm": 0.0, "logistic": 0.5}

# Up to this many models, use one aggregate column each, which is far cheaper than collect_set.
MAX_MODEL_COLUMNS = 32


def deduplicate_model_outputs(outputs: DataFrame) -> DataFrame:
    """Drop the exact duplicate rows that retried writes produce."""
    return outputs.distinct()


def to_hard_predictions(scores: DataFrame, predictions: DataFrame) -> DataFrame:
    """Union thresholded scores and predicted labels as ``prediction``, keeping duplicates."""
    is_scoring_model = F.col("model").isin(*CLEARING_SCORES)
    thresholds = F.create_map(
        *(F.lit(item) for entry in CLEARING_SCORES.items() for item in entry)
    )
    above_threshold = F.col("score") > thresholds[F.col("model")]
    score_predictions = (
        scores.where(is_scoring_model & is_finite("score"))
        .withColumn(
            "prediction",
            F.when(above_threshold, ORDINARY_LABEL).otherwise(PLUGIN_LABEL),
        )
        .drop("score")
    )
    return score_predictions.unionByName(
        predictions.where(~is_scoring_model & is_label("prediction"))
    )


def build_leaderboard(verdicts: DataFrame) -> DataFrame:
    """Return each model's accuracy, F1, rank within the run, and accuracy in its previous run."""
    true_positives = F.col("n_caught")
    errors = F.col("n_accused") + F.col("n_missed")
    metrics = compute_confusion_counts(
        deduplicate_model_outputs(verdicts), RUN_KEY
    ).select(
        *RUN_KEY,
        confusion_total().alias("n"),
        accuracy().alias("accuracy"),
        F.try_divide(2 * true_positives, 2 * true_positives + errors).alias(
            "plugin_f1"
        ),
    )
    rank_window = Window.partitionBy("run_stamp").orderBy(F.desc("accuracy"))
    lag_window = Window.partitionBy("model").orderBy("run_stamp")
    return metrics.withColumns(
        {
            "place": F.rank().over(rank_window),
            "prev_accuracy": F.lag("accuracy").over(lag_window),
        }
    )


def count_subsequent_reports(verdicts: DataFrame, plugin_list: DataFrame) -> DataFrame:
    """Count flagged and unflagged players who were reported after the run, per run and model.

    Excludes players already labelled as plugin users or reported at or before the run timestamp.
    ``lift`` is the report rate among flagged players divided by the overall report rate.
    """
    first_reports = plugin_list.groupBy("player").agg(
        F.min(format_utc_timestamp(F.col("listed_at"))).alias("first_report")
    )
    players = verdicts.groupBy(*RUN_KEY, "player").agg(
        F.bool_or(F.col("prediction") == PLUGIN_LABEL).alias("accused"),
        F.bool_or(F.col("label").eqNullSafe(PLUGIN_LABEL)).alias("labelled"),
    )
    flagged = F.col("accused")
    reported = F.col("first_report").isNotNull()
    already_known = F.col("labelled") | (
        reported & (F.col("first_report") <= F.col("run_stamp"))
    )
    flagged_report_rate = F.try_divide(
        F.count_if(flagged & reported), F.count_if(flagged)
    )
    return (
        players.join(first_reports, "player", "left")
        .where(~already_known)
        .groupBy(*RUN_KEY)
        .agg(
            F.count_if(flagged).alias("n_accused"),
            F.count_if(flagged & reported).alias("n_accused_listed"),
            F.count_if(~flagged).alias("n_cleared"),
            F.count_if(~flagged & reported).alias("n_cleared_listed"),
            F.try_divide(
                flagged_report_rate, F.count_if(reported) / F.count("*")
            ).alias("lift"),
        )
    )


def _collect_outputs_by_session(outputs: DataFrame, value: Column) -> DataFrame:
    """Collect each model's ``value`` into a ``marks`` array per run and session.

    Entries are deduplicated ``(model, mark)`` structs, sorted by model.
    """
    grouped = outputs.groupBy("run_stamp", *SESSION_KEY)
    models = [
        row.model
        for row in outputs.select("model").distinct().take(MAX_MODEL_COLUMNS + 1)
    ]
    if not 0 < len(models) <= MAX_MODEL_COLUMNS:
        entries = F.collect_set(F.struct("model", value.alias("mark")))
        return grouped.agg(F.sort_array(entries).alias("marks"))

    def aggregate_model_output(model: str) -> Column:
        model_value = F.max(F.when(F.col("model") == model, value))
        entry = F.struct(F.lit(model).alias("model"), model_value.alias("mark"))
        return F.when(model_value.isNotNull(), F.array(entry)).otherwise(F.array())

    return grouped.agg(
        F.concat(*map(aggregate_model_output, sorted(models))).alias("marks")
    )


def majority_vote(verdicts: DataFrame) -> DataFrame:
    """Return one ensemble prediction per run and session. Flagging requires a strict majority."""
    votes = _collect_outputs_by_session(
        verdicts, F.col("prediction") == PLUGIN_LABEL
    ).select(
        "run_stamp",
        *SESSION_KEY,
        F.size("marks").alias("n_votes"),
        F.filter("marks", lambda vote: vote["mark"])["model"].alias("accusers"),
    )
    flagged = 2 * F.size("accusers") > F.col("n_votes")
    return votes.withColumn(
        "verdict", F.when(flagged, PLUGIN_LABEL).otherwise(ORDINARY_LABEL)
    )


def compute_model_disagreement(predictions: DataFrame) -> DataFrame:
    """Compute McNemar's statistic for each pair of models in a run, over their shared sessions.

    Sessions are pre-aggregated by which models predicted them correctly, so model pairs are
    generated for those few patterns rather than for every session.
    """
    is_correct = F.col("prediction") == F.col("label")
    session_results = _collect_outputs_by_session(
        filter_valid_predictions(predictions), is_correct
    )
    pattern_counts = session_results.groupBy("run_stamp", "marks").count()
    pairs = (
        pattern_counts.withColumn("a", F.explode("marks"))
        .withColumn("b", F.explode("marks"))
        .where(F.col("a.model") < F.col("b.model"))
    )

    def count_sessions(a_correct: bool, b_correct: bool) -> Column:
        matches = (F.col("a.mark") == a_correct) & (F.col("b.mark") == b_correct)
        return F.sum(F.when(matches, F.col("count")).otherwise(0))

    only_a, only_b = F.col("only_a"), F.col("only_b")
    return (
        pairs.groupBy(
            "run_stamp",
            F.col("a.model").alias("model_a"),
            F.col("b.model").alias("model_b"),
        )
        .agg(
            F.sum("count").alias("n_shared"),
            count_sessions(True, True).alias("both_right"),
            count_sessions(True, False).alias("only_a"),
            count_sessions(False, True).alias("only_b"),
            count_sessions(False, False).alias("both_wrong"),
        )
        .withColumn("mcnemar", F.try_divide(F.pow(only_a - only_b, 2), only_a + only_b))
    )


def get_top_suspects(scores: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` players with the lowest latest scores per model and date.

    Known plugin users are excluded. Spark also applies the row number limit within each task,
    before the window shuffle.
    """
    latest_scores = (
        scores.where(is_finite("score"))
        .groupBy("model", *SESSION_KEY)
        .agg(F.max(F.struct("run_stamp", "score", "label")).alias("latest"))
        .select("model", *SESSION_KEY, "latest.*")
    )
    rank_window = Window.partitionBy("model", "d").orderBy("score", "player")
    return (
        latest_scores.where(~F.col("label").eqNullSafe(PLUGIN_LABEL))
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top_n)
        .select("model", "d", "position", "player", "run_stamp", "score")
    )
