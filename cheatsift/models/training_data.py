"""Labelled datasets and train/test splits prepared for ``pyspark.ml``."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cheatsift.conventions import LABELS, SESSION_KEY
from cheatsift.functions import vectors
from cheatsift.operators.features import (
    TEST,
    TRAIN,
    class_counts,
    count_labels,
    with_split,
)
from cheatsift.runtime import materialize

# The column that holds ``features`` as an ML vector.
VECTOR = "vector"
# Optional sample weight column, used when fitting linear models.
WEIGHT = "weight"

# Training makes many short passes, so overhead dominates in tasks with fewer vector entries.
_MIN_ENTRIES_PER_TASK = 500_000


def with_vector(examples: DataFrame) -> DataFrame:
    """Add a copy of ``features`` as an ML vector column, unless it already exists."""
    if VECTOR in examples.columns:
        return examples
    return examples.withColumn(VECTOR, array_to_vector("features"))


def materialize_examples(examples: DataFrame) -> DataFrame:
    """Materialize ``features`` as ML vectors to avoid converting them on every training pass.

    The array column remains as a view of the vector's values, at no compute or storage cost.
    """
    materialized = materialize(with_vector(examples).drop("features"))
    return materialized.withColumn("features", vectors.entries(VECTOR))


@dataclass(frozen=True)
class Examples:
    """A dataset with a ``label`` and ``features`` of length ``width``, plus its label counts.

    ``rows`` is read many times, so it should come from :func:`materialize_examples`.
    """

    rows: DataFrame
    width: int
    counts: dict[float, int]
    is_cached: bool = False

    @classmethod
    def of(cls, df: DataFrame, width: int) -> "Examples":
        """Create a dataset from ``df``, counting its labels."""
        return cls(df, width, count_labels(df))

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(self.counts.values())

    @property
    def has_both_labels(self) -> bool:
        """Whether both labels are present, as required to fit or evaluate a classifier."""
        return all(self.counts.values())

    def packed(self) -> DataFrame:
        """Coalesce the rows according to their total size to avoid small partitions."""
        n_partitions = math.ceil(self.size * self.width / _MIN_ENTRIES_PER_TASK)
        return self.rows.coalesce(max(n_partitions, 1))

    @contextmanager
    def cached(self) -> Iterator["Examples"]:
        """Persist only the columns needed for training, for the duration of the context."""
        if self.is_cached:
            yield self
            return
        weight_columns = {WEIGHT}.intersection(self.rows.columns)
        cached_df = (
            with_vector(self.packed())
            .select("label", VECTOR, *weight_columns)
            .persist()
        )
        try:
            df = cached_df.withColumn("features", vectors.entries(VECTOR))
            yield replace(self, rows=df, is_cached=True)
        finally:
            cached_df.unpersist()

    def fit(self, estimator: Estimator) -> Model:
        """Fit an ML estimator. The model expects input prepared by :func:`with_vector`."""
        # Setting the feature and class counts in the metadata saves the estimator two scans.
        df = (
            with_vector(self.packed())
            .withMetadata(VECTOR, {"ml_attr": {"num_attrs": self.width}})
            .withMetadata(
                "label", {"ml_attr": {"type": "nominal", "num_vals": len(LABELS)}}
            )
        )
        model = estimator.setFeaturesCol(VECTOR).fit(df)
        if isinstance(model, HasTrainingSummary):
            # Drop the summary: it references the SparkSession and would be serialized with the
            # model for every scoring task. Spark 4.1 cannot serialize a session once a metric
            # has been observed in it.
            model._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
        return model


@dataclass(frozen=True)
class Split:
    """A deterministic train/test split, computed once and reused across models."""

    train: Examples
    test: Examples
    class_counts: list[Row]

    @classmethod
    def of(
        cls, examples: DataFrame, width: int, keys: list[str] = SESSION_KEY
    ) -> "Split":
        """Split ``examples`` by the hash of their ``keys``."""
        split_df = materialize_examples(with_split(examples, keys))
        count_rows = class_counts(split_df).collect()

        def get_subset(split_name: str) -> Examples:
            counts = {
                row.label: row.n_sessions
                for row in count_rows
                if row.split == split_name
            }
            return Examples(split_df.where(F.col("split") == split_name), width, counts)

        return cls(get_subset(TRAIN), get_subset(TEST), count_rows)
