"""Walk-forward backtest of daily retraining.

The sufficient statistics of naive Bayes are sums, so cumulative sums over the dates give every
date's model at once. The sessions are scanned twice in total rather than once per date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cheatsift.conventions import ORDINARY_LABEL, PLUGIN_LABEL
from cheatsift.functions import vectors
from cheatsift.operators.evaluation import (
    accuracy,
    compute_confusion_counts,
    confusion_total,
)
from cheatsift.runtime import broadcast_if_small, materialize

_CLASSES = {"plugin": PLUGIN_LABEL, "ordinary": ORDINARY_LABEL}


def run_daily_backtest(examples: DataFrame, width: int) -> DataFrame:
    """Evaluate naive Bayes on each date's unit vectors after training on all earlier dates."""
    examples = materialize(examples.select("d", "label", "features"))
    models = broadcast_if_small(_fit_daily_models(examples, width))

    def joint_log_likelihood(class_name: str) -> Column:
        model = F.col(class_name)
        return model["log_prior"] + vectors.dot(F.col("features"), model["log_shares"])

    prediction = F.when(
        joint_log_likelihood("plugin") >= joint_log_likelihood("ordinary"), PLUGIN_LABEL
    ).otherwise(ORDINARY_LABEL)
    predictions = examples.join(models, "d").withColumn("prediction", prediction)
    return compute_confusion_counts(predictions, ["d", "n_train"]).select(
        "d",
        "n_train",
        confusion_total().alias("n_test"),
        "n_caught",
        "n_accused",
        "n_missed",
        accuracy().alias("accuracy"),
    )


def _fit_daily_models(examples: DataFrame, width: int) -> DataFrame:
    """Return one row of per-class parameters for each date whose history contains both labels."""
    aggregations = {}
    for name, label in _CLASSES.items():
        in_class = F.col("label") == label
        aggregations[f"n_{name}"] = F.count_if(in_class)
        aggregations[f"mass_{name}"] = F.sum(
            F.when(in_class, F.col("entry")).otherwise(0.0)
        )

    history_window = (
        Window.partitionBy("slot")
        .orderBy("d")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = (
        examples.select("d", "label", F.posexplode("features").alias("slot", "entry"))
        .groupBy("d", "slot")
        .agg(*(column.alias(name) for name, column in aggregations.items()))
        .withColumns({name: F.sum(name).over(history_window) for name in aggregations})
        .where((F.col("n_plugin") > 0) & (F.col("n_ordinary") > 0))
    )
    n_train = F.col("n_plugin") + F.col("n_ordinary")

    def build_class_params(class_name: str) -> Column:
        smoothed_total = F.col(f"mass_{class_name}") + width
        return F.struct(
            F.ln((F.col(f"n_{class_name}") + 1) / (n_train + 2)).alias("log_prior"),
            F.transform(
                f"slots.mass_{class_name}", lambda x: F.ln((x + 1) / smoothed_total)
            ).alias("log_shares"),
        ).alias(class_name)

    mass_columns = [f"mass_{name}" for name in _CLASSES]
    slots = F.sort_array(F.collect_list(F.struct("slot", *mass_columns)))
    return (
        history.groupBy("d", "n_plugin", "n_ordinary")
        .agg(
            slots.alias("slots"),
            *(F.sum(column).alias(column) for column in mass_columns),
        )
        .select("d", n_train.alias("n_train"), *map(build_class_params, _CLASSES))
    )
