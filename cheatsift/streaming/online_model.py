"""A linear classifier trained incrementally on sessions and their delayed reports.

Late log lines change a session's features and late reports change its label, so earlier training
examples must be retracted. Gradient updates cannot be reversed, but a linear discriminant depends
only on per-label sums. A changed session's old contribution is subtracted and its new one added, so
the model always equals a full refit on the current data.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cheatsift.conventions import LABELS, ORDINARY_LABEL, PLUGIN_LABEL, SESSION_KEY
from cheatsift.models.linear import margin
from cheatsift.operators.catalog import Catalog
from cheatsift.operators.features import normalize
from cheatsift.operators.moments import compute_pairwise_moments
from cheatsift.runtime import create_local_df, union_all
from cheatsift.sinks.dated_table import DatePartitionedTable, collect_distinct_dates
from cheatsift.streaming.ledger import (
    LedgerJob,
    get_invalidated_session_keys,
    label_usable_sessions,
)

# Fitting solves a square linear system whose size is the catalog's width.
MAX_WIDTH = 2048

_SCORES_SCHEMA = (
    "player string, d string, label double, score double, prediction double, batch bigint, "
    "n_learned bigint, seen_before boolean"
)
_SUM_COLUMNS = ("n", "sum_a", "sum_ab")
_MOMENTS_SCHEMA = "d string, label double, slot_a int, slot_b int, n double, sum_a double, sum_ab double"


@dataclass(frozen=True)
class Discriminant:
    """Models the log-odds of an ordinary player as ``weights @ x + bias`` for unit-norm ``x``."""

    weights: np.ndarray
    bias: float
    n_learned: int


def fit_discriminant(
    moments: DataFrame, width: int, ridge: float = 1e-3
) -> Discriminant | None:
    """Fit Fisher's linear discriminant from per-label :func:`compute_pairwise_moments` output.

    Return None if either label is missing.
    """
    totals = (
        moments.groupBy("label", "slot_a", "slot_b")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .toArrow()
        .to_pandas()
    )
    if set(totals["label"]) != set(LABELS):
        return None

    class_counts = {}
    means = {}
    scatter = np.zeros((width, width))
    for label, stats in totals.groupby("label"):
        a, b = stats["slot_a"], stats["slot_b"]
        sums = np.zeros(width)
        products = np.zeros((width, width))
        sums[a], products[a, b], products[b, a] = (
            stats["sum_a"],
            stats["sum_ab"],
            stats["sum_ab"],
        )
        class_counts[label] = int(stats["n"].iloc[0])
        means[label] = sums / class_counts[label]
        scatter += products - np.outer(sums, means[label])

    n_examples = sum(class_counts.values())
    covariance = scatter / n_examples + ridge * np.eye(width)
    weights = np.linalg.solve(covariance, means[ORDINARY_LABEL] - means[PLUGIN_LABEL])
    midpoint = (means[ORDINARY_LABEL] + means[PLUGIN_LABEL]) / 2
    bias = float(
        np.log(class_counts[ORDINARY_LABEL] / class_counts[PLUGIN_LABEL])
        - weights @ midpoint
    )
    return Discriminant(weights, bias, n_examples)


class OnlineModel(LedgerJob):
    """Trains the online classifier and maintains a row per usable session in ``scores``.

    Consumes the output of :func:`cheatsift.streaming.ledger.union_lines_and_reports`. A session is
    scored in the ``batch`` containing its latest line, before the model trains on that batch. The
    score is null if no model existed yet, and ``seen_before`` is true if the model had trained on
    an earlier version of the session. A later report updates the label but not the score.
    """

    def __init__(self, spark: SparkSession, out_dir: str, catalog: Catalog) -> None:
        if catalog.width > MAX_WIDTH:
            raise ValueError(
                f"The online model takes {MAX_WIDTH} ops at most, not {catalog.width}"
            )
        super().__init__(spark, out_dir, catalog)
        self._scores = DatePartitionedTable(
            spark, f"{out_dir}/scores", _SCORES_SCHEMA, key=["player"]
        )
        self._moments = DatePartitionedTable(
            spark, f"{out_dir}/moments", _MOMENTS_SCHEMA
        )
        self._checked = DatePartitionedTable(
            spark, f"{out_dir}/checked_dates", "d string, batch bigint"
        )

    def follow(self, changes: DataFrame, batch_id: int) -> None:
        dates = collect_distinct_dates(changes)
        self._score(changes, batch_id, dates)
        self._learn(changes, batch_id, dates)
        if new_checked_dates := set(
            collect_distinct_dates(changes.where("listed"))
        ) - set(self._checked.dates()):
            rows = [(date, batch_id) for date in new_checked_dates]
            self._checked.append(
                None, create_local_df(self.spark, rows, "d string, batch bigint")
            )

    def model(self) -> Discriminant | None:
        """Fit the current model on dates with a report, as only those are known to be reviewed."""
        return fit_discriminant(
            self._moments.read(self._checked.dates()), self._catalog.width
        )

    def read(self) -> DataFrame:
        return self._scores.read()

    def _learn(self, changes: DataFrame, batch_id: int, dates: Collection[str]) -> None:
        """Update per-date moments by subtracting each session's old state and adding its new one."""
        signed_examples = union_all(
            _build_examples(ledger_df).select(
                "d", "label", "features", F.lit(sign).alias("sign")
            )
            for ledger_df, sign in ((changes, 1), (changes.select("before.*"), -1))
        )
        group_cols = ["d", "label", "sign"]
        moments = compute_pairwise_moments(
            signed_examples, F.col("features"), self._catalog.width, group_cols
        )
        totals = (
            union_all([self._moments.read(dates).withColumn("sign", F.lit(1)), moments])
            .groupBy("d", "label", "slot_a", "slot_b")
            .agg(
                *(
                    F.sum(F.col("sign") * F.col(name)).alias(name)
                    for name in _SUM_COLUMNS
                )
            )
        )
        self._moments.replace(batch_id, totals.where(F.col("n") > 0), dates)

    def _score(self, changes: DataFrame, batch_id: int, dates: Collection[str]) -> None:
        model = self.model()
        score = (
            margin(model.weights) + model.bias if model else F.lit(None).cast("double")
        )
        was_usable = F.expr("before.n_login = before.n_logout AND before.online_s > 0")
        was_in_training_set = was_usable & F.col("d").isin(
            self._checked.dates() if model else []
        )
        is_report_only = F.col("n_events").eqNullSafe(F.col("before.n_events"))
        scored = (
            _build_examples(changes.where(~is_report_only))
            .withColumn("score", score)
            .select(
                *SESSION_KEY,
                "label",
                "score",
                (F.col("score") > 0).cast("double").alias("prediction"),
                F.lit(batch_id).alias("batch"),
                F.lit(model.n_learned if model else 0).alias("n_learned"),
                F.coalesce(was_in_training_set, F.lit(False)).alias("seen_before"),
            )
        )
        scores_to_relabel = self._scores.lookup(
            changes.where(is_report_only).select(SESSION_KEY), dates
        )
        updates = scored.unionByName(
            scores_to_relabel.withColumn("label", F.lit(PLUGIN_LABEL))
        )
        self._scores.upsert(
            batch_id, updates, removed=get_invalidated_session_keys(changes)
        )


def _build_examples(ledger_df: DataFrame) -> DataFrame:
    return normalize(
        label_usable_sessions(ledger_df).withColumnRenamed("counts", "features")
    )
