"""Train once on staff-reviewed dates, then flag suspects on all other dates."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cheatsift.conventions import SESSION_KEY
from cheatsift.models.classifiers import SVM
from cheatsift.models.linear import margin
from cheatsift.models.training_data import Examples
from cheatsift.operators.catalog import Catalog
from cheatsift.operators.features import build_labelled_sessions, build_unit_features
from cheatsift.operators.labels import with_date_listed
from cheatsift.runtime import materialize
from cheatsift.sinks.parquet import write_table
from cheatsift.sinks.reports import resolve_run_stamp
from cheatsift.sinks.slots import pin_slots, validate_slots
from cheatsift.sources.files import Folder

logger = logging.getLogger(__name__)

SCORE_SCHEMA = "player string, d string, score double, suspect boolean, n_train bigint"

_MODEL_FILE = "svm.json"


def build_scoring_examples(
    events: DataFrame, catalog: Catalog, plugin_list: DataFrame
) -> DataFrame:
    """Materialize labelled unit vectors with ``date_listed`` for both training and scoring."""
    examples = build_unit_features(
        build_labelled_sessions(events, catalog, plugin_list)
    )
    return materialize(with_date_listed(examples, plugin_list, catalog.log_format))


def train_model(
    examples: DataFrame, catalog: Catalog, out_dir: str, run_stamp: str | None = None
) -> str | None:
    """Fit the SVM on dates covered by the plugin list and save it to ``models/<stamp>``.

    Returns the run stamp, or None if either class is missing from those dates.
    """
    run_stamp = resolve_run_stamp(run_stamp)
    train = Examples.of(examples.where("date_listed"), catalog.width)
    model = SVM.fit(train)
    if model is None:
        logger.warning(
            "No model is stored: the dates that the list covers lack a label."
        )
        return None

    model_dir = Folder(examples.sparkSession, f"{out_dir}/models/{run_stamp}")
    pin_slots(model_dir, catalog)
    model_dir.create_json(
        _MODEL_FILE, {"weights": model.weights.tolist(), "n_train": train.size}
    )
    logger.info("Stored model %s, fitted on %d sessions.", run_stamp, train.size)
    return run_stamp


def score_unchecked_dates(
    examples: DataFrame, catalog: Catalog, out_dir: str, run_stamp: str
) -> DataFrame:
    """Score dates not in the plugin list with a saved model, whose feature slots must match.

    Writes sessions with score <= 0 to ``suspects/<stamp>``, partitioned by date.
    Returns all scored sessions.
    """
    model_dir = Folder(
        examples.sparkSession, f"{out_dir}/models/{resolve_run_stamp(run_stamp)}"
    )
    validate_slots(model_dir, catalog)
    model = model_dir.read_json(_MODEL_FILE)

    scores = (
        examples.where(~F.col("date_listed"))
        .select(*SESSION_KEY, margin(model["weights"]).alias("score"))
        .withColumn("suspect", F.col("score") <= 0)
        .withColumn("n_train", F.lit(model["n_train"]).cast("bigint"))
    )
    suspects = (
        scores.where("suspect").select(*SESSION_KEY, "score").hint("rebalance", "d")
    )
    write_table(suspects, f"{out_dir}/suspects/{run_stamp}", "d")
    return scores
