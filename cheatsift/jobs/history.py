"""Test set predictions from all detection runs, stored in tables for the run history queries."""

from pyspark.sql import DataFrame, SparkSession

from cheatsift.conventions import SESSION_KEY
from cheatsift.models.classifiers import PREDICTION, SCORE, Classifier
from cheatsift.models.training_data import Split
from cheatsift.operators.verdicts import to_hard_predictions, build_leaderboard
from cheatsift.runtime import union_all
from cheatsift.sinks.parquet import write_table
from cheatsift.sources.files import Folder
from cheatsift.sources.tables import read_table

_TABLES = {SCORE: "past_scores", PREDICTION: "past_predictions"}


class RunHistory:
    """Manage ``past_scores`` and ``past_predictions``, partitioned by run and model."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self._spark, self._out_dir = spark, out_dir
        for table in _TABLES.values():
            Folder(spark, out_dir).create_folder(f"{table}.parquet")

    def answers(
        self, run_stamp: str, classifier: Classifier, split: Split
    ) -> DataFrame:
        """Return a classifier's saved test predictions, fitting it only if this run has none."""
        output_col = classifier.answer_column
        table_path = f"{self._out_dir}/{_TABLES[output_col]}.parquet"
        path = f"{table_path}/run_stamp={run_stamp}/model={classifier.name}"
        if not Folder(self._spark, path).is_finished():
            write_table(
                classifier.test(split).select(*SESSION_KEY, output_col, "label"), path
            )
        schema = f"player string, d string, {output_col} double, label double"
        return self._spark.read.schema(schema).parquet(path)

    def read(self) -> DataFrame:
        """Read all saved model outputs. Each row has either a ``score`` or a ``prediction``."""
        predictions = union_all(self._tables())
        return predictions.select("run_stamp", "model", *SESSION_KEY, "label", *_TABLES)

    def write_leaderboard(self) -> DataFrame:
        """Rank the models from all recorded runs and write the result to ``leaderboard``."""
        leaderboard = build_leaderboard(to_hard_predictions(*self._tables()))
        return write_table(leaderboard, f"{self._out_dir}/leaderboard")

    def _tables(self) -> list[DataFrame]:
        return [
            read_table(self._spark, self._out_dir, table) for table in _TABLES.values()
        ]
