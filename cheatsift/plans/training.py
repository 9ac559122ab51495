"""Queries that fit models. They return no rows if the training data is missing either class."""

from pyspark.sql import DataFrame, SparkSession

from cheatsift.conventions import SESSION_KEY
from cheatsift.jobs import scoring
from cheatsift.jobs.detection import RunOutput, retrain
from cheatsift.models import experiments, explain
from cheatsift.models.backtest import run_daily_backtest
from cheatsift.models.classifiers import BAYES, FOREST, LOGISTIC, SVM, TREE, Classifier
from cheatsift.models.training_data import Examples
from cheatsift.models.unlisted import estimate_unlisted
from cheatsift.plans.game_data import GameData
from cheatsift.runtime import create_local_df, scratch_folder
from cheatsift.sources.tables import DataDir, read_table


def svm_train_evaluate(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Return the linear SVM's margin for each test session, and write its AUCs and curves."""
    return _train_evaluate(SVM, spark, data_dir, out_dir)


def logistic_train_evaluate(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Return each test session's probability of being ordinary, and write the AUCs and curves."""
    return _train_evaluate(LOGISTIC, spark, data_dir, out_dir)


def tree_train_evaluate(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Return the decision tree's prediction for each test session, and write its metrics."""
    return _train_evaluate(TREE, spark, data_dir, out_dir)


def forest_train_evaluate(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Return the random forest's prediction for each test session, and write its metrics."""
    return _train_evaluate(FOREST, spark, data_dir, out_dir)


def bayes_train_evaluate(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Return the naive Bayes model's prediction for each test session, and write its metrics."""
    return _train_evaluate(BAYES, spark, data_dir, out_dir)


def retrain_from_saved_features(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Retrain and evaluate the four standard classifiers on saved features, without the logs."""
    lines = read_table(spark, data_dir, "saved_features")
    return retrain(lines, out_dir or scratch_folder(spark, "retrain"))


def svm_weights(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each op's weight in the converged SVM. Negative weights indicate plugin use."""
    data = GameData(spark, data_dir)
    return explain.svm_weight_table(data.split().train, data.catalog)


def logistic_weights(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each op's weight in the converged logistic regression model."""
    data = GameData(spark, data_dir)
    return explain.logistic_weight_table(data.split().train, data.catalog)


def bayes_parameters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the naive Bayes class priors and smoothed per-op likelihoods."""
    data = GameData(spark, data_dir)
    return explain.bayes_parameter_table(data.split().train, data.catalog)


def forest_op_importance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank the tracked ops by random forest feature importance."""
    data = GameData(spark, data_dir)
    return explain.forest_importance_table(data.split().train, data.catalog)


def tree_rules_export(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Export the decision tree as rules over named ops, so staff can explain a flagged session."""
    data = GameData(spark, data_dir)
    return explain.tree_rule_table(data.split().train, data.catalog)


def bayes_daily_backtest(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Backtest daily retraining: evaluate each listed date with a model fitted on earlier dates."""
    data = GameData(spark, data_dir)
    return run_daily_backtest(
        data.examples_with_date_listed().where("date_listed"), data.catalog.width
    )


def player_fold_cross_validation(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Return out-of-fold session scores with folds grouped by player, and write per-fold AUCs."""
    data = GameData(spark, data_dir)
    run = RunOutput(spark, out_dir or scratch_folder(spark, "folds"))
    scores = experiments.cross_validate_by_player(data.examples(), data.catalog.width)
    experiments.report_folds(scores, run.reports, run.stamp)
    return scores


def svm_penalty_search(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Tune the SVM's regularization on the training set only, to avoid test-set leakage."""
    return experiments.search_svm_penalty(GameData(spark, data_dir).split().train)


def class_weighted_logistic(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Test verdicts of a logistic model that does not overlook the rare plugin users."""
    return experiments.predict_with_class_weights(GameData(spark, data_dir).split())


def saved_model_scoring(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Train and save an SVM on the dates in the plugin list, then score the unlisted dates."""
    data = GameData(spark, data_dir)
    out_dir = out_dir or scratch_folder(spark, "scoring")
    examples = scoring.build_scoring_examples(
        data.events(), data.catalog, data.plugin_list
    )
    if run_stamp := scoring.train_model(examples, data.catalog, out_dir):
        return scoring.score_unchecked_dates(examples, data.catalog, out_dir, run_stamp)
    return create_local_df(spark, [], scoring.SCORE_SCHEMA)


def suspect_evidence(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top three contributing ops for each suspect on a date not in the plugin list."""
    data = GameData(spark, data_dir)
    examples = scoring.build_scoring_examples(
        data.events(), data.catalog, data.plugin_list
    )
    train = Examples.of(examples.where("date_listed"), data.catalog.width)
    return explain.explain_suspects(
        train, examples.where("NOT date_listed"), data.catalog
    )


def unlisted_plugin_user_estimate(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate how many plugin sessions are mislabelled as ordinary, and correct the metrics."""
    data = GameData(spark, data_dir)
    return estimate_unlisted(data.examples_with_date_listed(), data.catalog.width)


def _train_evaluate(
    classifier: Classifier, spark: SparkSession, data_dir: DataDir, out_dir: str | None
) -> DataFrame:
    run = RunOutput(spark, out_dir or scratch_folder(spark, classifier.name))
    model_outputs = classifier.test(GameData(spark, data_dir).split())
    run.report(classifier, model_outputs)
    return model_outputs.select(*SESSION_KEY, "label", classifier.answer_column)
