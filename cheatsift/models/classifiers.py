"""The five supported classifiers and their hyperparameters."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cheatsift.conventions import ORDINARY_LABEL, SEED
from cheatsift.models.linear import margin
from cheatsift.models.logistic import LogisticFit, fit_logistic
from cheatsift.models.svm import SVM_PENALTY, SvmFit, fit_svms
from cheatsift.models.training_data import Examples, Split, with_vector

# Each classifier outputs one of these columns. A high score indicates an ordinary player.
SCORE = "score"
PREDICTION = "prediction"


@dataclass(frozen=True)
class Classifier(ABC):
    """Base class for a classifier over labelled ``features``. ``name`` identifies it in reports."""

    name: str
    answer_column: str

    def fit(self, train: Examples, **params: Any) -> Any | None:
        """Return the fitted model, or None if ``train`` lacks either label."""
        return self._fit(train, **params) if train.has_both_labels else None

    def answer(self, model: Any | None, examples: DataFrame) -> DataFrame:
        """Add the model's output column to ``examples``. Return no rows if ``model`` is None."""
        if model is None:
            return examples.limit(0).withColumn(
                self.answer_column, F.lit(None).cast("double")
            )
        return self._answer(model, examples)

    def test(self, split: Split) -> DataFrame:
        """Fit on the training set and return the test set with the model's output column."""
        return self.answer(self.fit(split.train), split.test.rows)

    @abstractmethod
    def _fit(self, train: Examples, **params: Any) -> Any: ...

    @abstractmethod
    def _answer(self, model: Any, examples: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class SvmClassifier(Classifier):
    """A linear SVM without intercept. Its score is the raw margin."""

    penalty: float = SVM_PENALTY

    def _fit(self, train: Examples, **params: Any) -> SvmFit:
        return fit_svms(train, [self.penalty], **params)[0]

    def _answer(self, model: SvmFit, examples: DataFrame) -> DataFrame:
        return examples.withColumn(SCORE, margin(model.weights))


@dataclass(frozen=True)
class LogisticClassifier(Classifier):
    """Logistic regression without intercept. Its score is the probability of an ordinary player."""

    def _fit(self, train: Examples, tolerance: float = 1e-4) -> LogisticFit:
        return fit_logistic(train, tolerance)

    def _answer(self, model: LogisticFit, examples: DataFrame) -> DataFrame:
        return examples.withColumn(SCORE, 1 / (1 + F.exp(-margin(model.weights))))


@dataclass(frozen=True)
class MlClassifier(Classifier):
    """A ``pyspark.ml`` estimator wrapper. Its score is the probability of an ordinary player."""

    estimator: type[Estimator]
    params: Mapping[str, Any]

    def _fit(self, train: Examples, **params: Any) -> Model:
        return train.fit(self.estimator(**{**self.params, **params}))

    def _answer(self, model: Model, examples: DataFrame) -> DataFrame:
        predictions = model.transform(with_vector(examples))
        scored = predictions.withColumn(
            SCORE, vector_to_array("probability")[int(ORDINARY_LABEL)]
        )
        return scored.select(*examples.columns, self.answer_column)


# minInfoGain prevents spurious splits caused by floating-point rounding errors.
_TREE_PARAMS = {
    "impurity": "gini",
    "maxDepth": 10,
    "maxBins": 32,
    "minInfoGain": 1e-12,
    "seed": SEED,
}
_FOREST_PARAMS = {**_TREE_PARAMS, "numTrees": 13, "featureSubsetStrategy": "sqrt"}
# Multinomial naive Bayes fails to fit if any feature value is negative.
_BAYES_PARAMS = {"modelType": "multinomial", "smoothing": 1.0}

SVM = SvmClassifier("svm", SCORE)
LOGISTIC = LogisticClassifier("logistic", SCORE)
TREE = MlClassifier("tree", PREDICTION, DecisionTreeClassifier, _TREE_PARAMS)
FOREST = MlClassifier("forest", PREDICTION, RandomForestClassifier, _FOREST_PARAMS)
BAYES = MlClassifier("bayes", PREDICTION, NaiveBayes, _BAYES_PARAMS)

CLASSIFIERS = {
    classifier.name: classifier for classifier in (SVM, LOGISTIC, TREE, FOREST, BAYES)
}
DEFAULT_CLASSIFIERS = (SVM, LOGISTIC, TREE, BAYES)
