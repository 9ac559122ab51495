"""Estimate the plugin use missing from the plugin list and its effect on the reported metrics.

This is positive-unlabelled (PU) learning: the list is assumed to be a random sample of the true
plugin sessions (Elkan and Noto, KDD 2008). The most suspicious held-out sessions are then nearly
all plugin use, so the fraction of them that is listed estimates the list's coverage (Garg et al.,
NeurIPS 2021). Ordinary players among them lower the estimated coverage, so the number of missed
sessions is biased upwards.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cheatsift.conventions import ORDINARY_LABEL, PLUGIN_LABEL
from cheatsift.models.classifiers import SCORE, MlClassifier
from cheatsift.models.training_data import Examples, materialize_examples
from cheatsift.operators.curves import (
    compute_curve_areas,
    compute_curve_points,
    with_flag_counts,
)
from cheatsift.operators.features import TEST, TRAIN, count_labels, with_split
from cheatsift.runtime import create_local_df, materialize

logger = logging.getLogger(__name__)

# z-score for a one-sided 99% confidence bound.
_WILSON_Z = 2.326
_SCHEMA = "metric string, as_listed double, corrected double"
# This model's probabilities are summed, so it fits an intercept to calibrate their mean.
_CALIBRATED_CLASSIFIER = MlClassifier(
    "calibrated", SCORE, LogisticRegression, {"maxIter": 100, "tol": 1e-4}
)


@dataclass(frozen=True)
class _ObservedMetrics:
    """Label counts and AUC against the list. ``flagged`` counts the flagged subset of ``test``."""

    covered: dict[float, int]
    test: dict[float, int]
    flagged: dict[float, int]
    auc: float

    def metrics(self, coverage: float) -> dict[str, float | None]:
        """Compute the metrics assuming the fraction ``coverage`` of plugin sessions is listed."""
        n_test = sum(self.test.values())
        n_flagged = sum(self.flagged.values())
        n_plugin = self.test[PLUGIN_LABEL] / coverage
        true_positives = min(self.flagged[PLUGIN_LABEL] / coverage, n_flagged)
        # The fraction of sessions labelled ordinary that are actually plugin use.
        noise_rate = (n_plugin - self.test[PLUGIN_LABEL]) / self.test[ORDINARY_LABEL]
        n_unlisted = min(
            self.covered[PLUGIN_LABEL] * (1 / coverage - 1),
            self.covered[ORDINARY_LABEL],
        )
        return {
            "list_coverage": coverage,
            "unlisted_plugin_sessions": n_unlisted,
            "plugin_sessions": self.covered[PLUGIN_LABEL] + n_unlisted,
            "plugin_share": _clipped_ratio(
                self.covered[PLUGIN_LABEL] + n_unlisted, sum(self.covered.values())
            ),
            "AUC": _clipped_ratio(self.auc - noise_rate / 2, 1 - noise_rate),
            "accuracy": _clipped_ratio(
                n_test - n_flagged - n_plugin + 2 * true_positives, n_test
            ),
            "plugin_precision": _clipped_ratio(true_positives, n_flagged),
            "plugin_recall": _clipped_ratio(true_positives, n_plugin),
            "plugin_f1": _clipped_ratio(2 * true_positives, n_flagged + n_plugin),
            "accusation_rate": _clipped_ratio(
                n_flagged - true_positives, n_test - n_plugin
            ),
        }


def _clipped_ratio(numerator: float, denominator: float) -> float | None:
    return min(max(numerator / denominator, 0.0), 1.0) if denominator > 1e-9 else None


def estimate_unlisted(examples: DataFrame, width: int) -> DataFrame:
    """Return one row per metric, as observed and as corrected for unlisted plugin sessions.

    ``examples`` must have a ``date_listed`` column. The metrics apply to the dates the list covers
    and to a logistic model that flags a session when the probability of plugin use exceeds 0.5. An
    extra row estimates the number of plugin sessions on all other dates. The result is empty if
    the training or test set lacks either label, or if the model finds no sessions that are listed
    significantly more often than the base rate.
    """
    spark = examples.sparkSession
    split_df = materialize_examples(with_split(examples))
    train, test = (
        Examples.of(
            split_df.where(F.col("date_listed") & (F.col("split") == split_name)), width
        )
        for split_name in (TRAIN, TEST)
    )
    if not (train.has_both_labels and test.has_both_labels):
        return create_local_df(spark, [], _SCHEMA)

    model = _CALIBRATED_CLASSIFIER.fit(train, regParam=1 / train.size)
    scores = _CALIBRATED_CLASSIFIER.answer(model, test.rows)
    curve_points = materialize(compute_curve_points(scores, []))
    coverage = _estimate_list_coverage(
        curve_points, base_rate=test.counts[PLUGIN_LABEL] / test.size
    )
    if coverage is None:
        logger.warning(
            "The list's coverage cannot be estimated: no sessions stand out as listed."
        )
        return create_local_df(spark, [], _SCHEMA)

    p_plugin = (1 - F.col("score")) / coverage
    observed = _ObservedMetrics(
        covered={label: n + test.counts[label] for label, n in train.counts.items()},
        test=test.counts,
        flagged=count_labels(scores.where(p_plugin > 0.5)),
        auc=compute_curve_areas(curve_points, []).first().auc,
    )
    unchecked_scores = _CALIBRATED_CLASSIFIER.answer(
        model, split_df.where(~F.col("date_listed"))
    )
    n_unchecked_plugin = (
        unchecked_scores.agg(F.sum(F.least(p_plugin, F.lit(1.0)))).first()[0] or 0.0
    )

    as_listed = observed.metrics(1.0)
    corrected = observed.metrics(coverage)
    rows = [(metric, as_listed[metric], corrected[metric]) for metric in corrected]
    rows.append(("plugin_sessions_on_unchecked_dates", 0.0, n_unchecked_plugin))
    return create_local_df(spark, rows, _SCHEMA)


def _estimate_list_coverage(curve_points: DataFrame, base_rate: float) -> float | None:
    """Return the precision against the list at the threshold with the highest Wilson lower bound.

    Return None if no lower bound exceeds ``base_rate``.
    """
    n_flagged = F.col("n_flagged")
    n_listed = F.col("n_caught")
    precision = n_listed / n_flagged
    lower_bound = (
        n_listed
        + _WILSON_Z**2 / 2
        - _WILSON_Z * F.sqrt(n_listed * (1 - precision) + _WILSON_Z**2 / 4)
    ) / (n_flagged + _WILSON_Z**2)
    significant_thresholds = with_flag_counts(curve_points).where(
        lower_bound > base_rate
    )
    return significant_thresholds.agg(F.max_by(precision, lower_bound)).first()[0]
