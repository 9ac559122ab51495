"""Count-based evaluation metrics for a single model's predictions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cheatsift.conventions import ORDINARY_LABEL, PLUGIN_LABEL
from cheatsift.functions.scalars import is_label, safe_divide


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows where both ``prediction`` and ``label`` are valid labels."""
    return predictions.where(is_label("prediction") & is_label("label"))


def compute_confusion_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix for each group.

    ``n_caught`` and ``n_missed`` count flagged and unflagged plugin users; ``n_accused`` and
    ``n_cleared`` count flagged and unflagged ordinary players.
    """

    def count_outcome(prediction: float, label: float) -> Column:
        return F.count_if(
            (F.col("prediction") == prediction) & (F.col("label") == label)
        )

    return (
        filter_valid_predictions(predictions)
        .groupBy(*keys)
        .agg(
            count_outcome(PLUGIN_LABEL, PLUGIN_LABEL).alias("n_caught"),
            count_outcome(PLUGIN_LABEL, ORDINARY_LABEL).alias("n_accused"),
            count_outcome(ORDINARY_LABEL, PLUGIN_LABEL).alias("n_missed"),
            count_outcome(ORDINARY_LABEL, ORDINARY_LABEL).alias("n_cleared"),
        )
    )


def confusion_total() -> Column:
    """Return the total prediction count for a row of :func:`compute_confusion_counts`."""
    return (
        F.col("n_caught") + F.col("n_accused") + F.col("n_missed") + F.col("n_cleared")
    )


def accuracy() -> Column:
    """Return the fraction of correct predictions for a row of :func:`compute_confusion_counts`."""
    return safe_divide(
        F.col("n_caught") + F.col("n_cleared"), confusion_total(), math.nan
    )


def compute_prediction_metrics(
    predictions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute accuracy, precision, recall and F1 with ordinary players as positives. 0/0 is NaN."""
    tp = F.col("n_cleared")
    precision = safe_divide(tp, tp + F.col("n_missed"), math.nan)
    recall = safe_divide(tp, tp + F.col("n_accused"), math.nan)
    return compute_confusion_counts(predictions, keys).select(
        *keys,
        confusion_total().alias("n"),
        accuracy().alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        safe_divide(2 * precision * recall, precision + recall, math.nan).alias(
            "f1_measure"
        ),
    )


def compute_plugin_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts, precision and recall with plugin users as positives. 0/0 is null."""
    tp, fp = F.col("n_caught"), F.col("n_accused")
    return compute_confusion_counts(predictions, keys).withColumns(
        {
            "plugin_precision": F.try_divide(tp, tp + fp),
            "plugin_recall": F.try_divide(tp, tp + F.col("n_missed")),
            "accusation_rate": F.try_divide(fp, fp + F.col("n_cleared")),
        }
    )


def compute_calibration(
    scores: DataFrame, keys: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compare the mean predicted probability with the observed rate, per group and score bin."""
    score, label = F.col("score"), F.col("label")
    bin_index = F.least(F.floor(score * n_bins).cast("int"), F.lit(n_bins - 1))
    return (
        scores.where(score.between(0, 1) & is_label("label"))
        .groupBy(*keys, bin_index.alias("bin"))
        .agg(
            F.count("*").alias("n"),
            F.avg(score).alias("mean_score"),
            F.avg(label).alias("ordinary_share"),
            F.avg((score - label) * (score - label)).alias("brier"),
        )
    )
