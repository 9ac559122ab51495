"""Model experiments: cross-validation, hyperparameter search and class weighting."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cheatsift.conventions import ORDINARY_LABEL, PLUGIN_LABEL, SEED, SESSION_KEY
from cheatsift.functions.scalars import hash_bucket
from cheatsift.models.classifiers import LOGISTIC
from cheatsift.models.linear import margin
from cheatsift.models.svm import fit_svms
from cheatsift.models.training_data import WEIGHT, Examples, Split, materialize_examples
from cheatsift.operators.curves import compute_curve_areas, compute_curve_points
from cheatsift.runtime import run_concurrently, create_local_df, materialize, union_all
from cheatsift.sinks.reports import ReportStore


def cross_validate_by_player(
    examples: DataFrame, width: int, n_folds: int = 5
) -> DataFrame:
    """Compute an out-of-fold logistic score for every session, with folds grouped by player.

    The score is null where the training folds lack either label.
    """
    player_fold = hash_bucket(["player"], SEED, n_folds)
    with_folds = materialize_examples(examples.withColumn("fold", player_fold))

    def score_fold(fold: int) -> DataFrame:
        held_out = with_folds.where(F.col("fold") == fold)
        if model := LOGISTIC.fit(
            Examples.of(with_folds.where(F.col("fold") != fold), width)
        ):
            return LOGISTIC.answer(model, held_out)
        return held_out.withColumn("score", F.lit(None).cast("double"))

    fold_scores = run_concurrently(examples.sparkSession, score_fold, range(n_folds))
    return materialize(
        union_all(fold_scores).select(*SESSION_KEY, "fold", "label", "score")
    )


def report_folds(scores: DataFrame, reports: ReportStore, run_stamp: str) -> None:
    """Write each fold's AUCs and curves under the model name ``logistic_fold<number>``."""
    model_name = F.format_string(f"{LOGISTIC.name}_fold%d", "fold")
    reports.write_scores(
        scores.withColumns({"run_stamp": F.lit(run_stamp), "model": model_name})
    )


def search_svm_penalty(
    train: Examples,
    penalties: Sequence[float] = (0.001, 0.01, 0.1),
    n_fit_buckets: int = 50,
) -> DataFrame:
    """Fit one SVM per penalty on the lower buckets of the training set and validate on the rest.

    The penalty with the highest validation AUC is marked ``chosen``. Ties go to the larger penalty.
    """
    fit_set = Examples.of(
        train.rows.where(F.col("bucket") < n_fit_buckets), train.width
    )
    validation_set = Examples.of(
        train.rows.where(F.col("bucket") >= n_fit_buckets), train.width
    )

    rows = []
    if fit_set.has_both_labels and validation_set.has_both_labels:
        models = fit_svms(fit_set, penalties)
        margins = F.array(*(margin(model.weights) for model in models))
        scores = validation_set.rows.select(
            "label", F.posexplode(margins).alias("trial", "score")
        )
        areas = compute_curve_areas(
            compute_curve_points(scores, ["trial"]), ["trial"]
        ).collect()
        auc = {models[row.trial].penalty: row.auc for row in areas}
        best_penalty = max(penalties, key=lambda penalty: (auc[penalty], penalty))
        sizes = (fit_set.size, validation_set.size)
        rows = [
            (
                model.penalty,
                *sizes,
                model.weights,
                auc[model.penalty],
                model.penalty == best_penalty,
            )
            for model in models
        ]
    schema = (
        "penalty double, n_fit bigint, n_validate bigint, weights array<double>, "
        "validation_auc double, chosen boolean"
    )
    return create_local_df(train.rows.sparkSession, rows, schema)


def predict_with_class_weights(split: Split) -> DataFrame:
    """Return test scores and predictions from a logistic model with balanced class weights."""
    train = split.train
    class_count = F.when(
        F.col("label") == PLUGIN_LABEL, train.counts[PLUGIN_LABEL]
    ).otherwise(train.counts[ORDINARY_LABEL])
    weighted_train = replace(
        train, rows=train.rows.withColumn(WEIGHT, train.size / 2 / class_count)
    )
    scores = LOGISTIC.answer(LOGISTIC.fit(weighted_train), split.test.rows)
    prediction = F.when(F.col("score") > 0.5, ORDINARY_LABEL).otherwise(PLUGIN_LABEL)
    return scores.select(*SESSION_KEY, "label", "score", prediction.alias("prediction"))
