"""Streaming jobs that incrementally update session totals, features and predictions."""

from pyspark.ml.classification import NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cheatsift.conventions import PLUGIN_LABEL
from cheatsift.functions import vectors
from cheatsift.jobs.session_table import SessionTable
from cheatsift.models.classifiers import BAYES
from cheatsift.models.training_data import Examples, materialize_examples, with_vector
from cheatsift.operators.catalog import Catalog
from cheatsift.operators.features import (
    normalize,
    build_rate_features,
    build_unit_features,
)
from cheatsift.sinks.dated_table import DatePartitionedTable
from cheatsift.streaming.base import MergeJob
from cheatsift.streaming.ledger import (
    LedgerJob,
    get_invalidated_session_keys,
    label_usable_sessions,
)

VERDICT_SCHEMA = "player string, d string, p_plugin double, prediction double"

_FEATURE_SCHEMA = "player string, d string, label double, features array<double>"


class SessionTotals(MergeJob):
    """Maintains each session's totals and status in the ``sessions`` table."""

    def __init__(self, spark: SparkSession, out_dir: str, catalog: Catalog) -> None:
        super().__init__(spark, out_dir)
        self._sessions = SessionTable(spark, out_dir, catalog)

    def apply(self, batch_df: DataFrame, load_id: int) -> None:
        self._sessions.apply(batch_df, load_id)

    def read(self) -> DataFrame:
        return self._sessions.read().drop("online_s", "first_load", "last_load")


class LabelledFeatures(LedgerJob):
    """Maintains each usable session's label and rate features in the ``features`` table.

    Consumes the stream from :func:`cheatsift.streaming.ledger.union_lines_and_reports`. If a
    late-arriving line makes a session unusable, its row is deleted.
    """

    def __init__(self, spark: SparkSession, out_dir: str, catalog: Catalog) -> None:
        super().__init__(spark, out_dir, catalog)
        self._features = DatePartitionedTable(
            spark, f"{out_dir}/features", _FEATURE_SCHEMA, key=["player"]
        )

    def follow(self, changes_df: DataFrame, load_id: int) -> None:
        features_df = build_rate_features(label_usable_sessions(changes_df))
        self._features.upsert(
            load_id, features_df, removed=get_invalidated_session_keys(changes_df)
        )

    def read(self) -> DataFrame:
        return self._features.read()


def fit_and_save_bayes_model(
    examples_df: DataFrame, n_features: int, model_dir: str
) -> bool:
    """Fit naive Bayes on the normalized examples and save the model for :class:`SessionScoring`.

    Returns False without saving if either class is missing from the examples.
    """
    model = BAYES.fit(
        Examples.of(materialize_examples(normalize(examples_df)), n_features)
    )
    if model:
        model.save(model_dir)
    return model is not None


class SessionScoring(LedgerJob):
    """Scores usable sessions with a saved naive Bayes model and upserts them into ``verdicts``."""

    def __init__(
        self, spark: SparkSession, out_dir: str, catalog: Catalog, model_dir: str
    ) -> None:
        super().__init__(spark, out_dir, catalog)
        self._verdicts = DatePartitionedTable(
            spark, f"{out_dir}/verdicts", VERDICT_SCHEMA, key=["player"]
        )
        self._model = NaiveBayesModel.load(model_dir)

    def follow(self, changes_df: DataFrame, load_id: int) -> None:
        examples_df = build_unit_features(label_usable_sessions(changes_df)).withColumn(
            "features", vectors.resize(F.col("features"), self._model.numFeatures)
        )
        predictions_df = self._model.transform(with_vector(examples_df)).withColumn(
            "p_plugin", vector_to_array("probability")[int(PLUGIN_LABEL)]
        )
        self._verdicts.upsert(
            load_id, predictions_df, removed=get_invalidated_session_keys(changes_df)
        )

    def read(self) -> DataFrame:
        return self._verdicts.read()
