"""Model explanation tables with op names, so that staff can see why a player was flagged.

Every table is empty if ``train`` lacks either label.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cheatsift.conventions import LABELS, PLUGIN_LABEL, SESSION_KEY
from cheatsift.functions.vectors import array_literal
from cheatsift.models.classifiers import BAYES, FOREST, SVM, TREE
from cheatsift.models.logistic import fit_logistic
from cheatsift.models.training_data import Examples
from cheatsift.operators.catalog import Catalog
from cheatsift.runtime import create_local_df, scratch_folder


def svm_weight_table(train: Examples, catalog: Catalog) -> DataFrame:
    """Return each op's weight in the converged SVM. A negative weight indicates plugin use."""
    rows = []
    if model := SVM.fit(train):
        rows = [
            (op, slot, model.weights[slot], model.objective, train.size)
            for slot, op in enumerate(catalog.ops)
        ]
    schema = "op string, slot int, weight double, objective double, n_train bigint"
    return create_local_df(train.rows.sparkSession, rows, schema)


def explain_suspects(
    train: Examples, examples: DataFrame, catalog: Catalog, ops_per_suspect: int = 3
) -> DataFrame:
    """Return the ops that lower the score most for each example flagged by the SVM.

    An op's ``contribution`` is its weight times its feature value. The contributions of all ops
    sum to the score.
    """
    model = SVM.fit(train)
    weights = array_literal(model.weights if model else [], "double")
    contributions = F.transform(
        "features",
        lambda x, slot: F.struct((x * weights[slot]).alias("term"), slot.alias("slot")),
    )
    lowest_contributions = F.slice(F.sort_array(contributions), 1, ops_per_suspect)
    reasons = (
        SVM.answer(model, examples)
        .where(F.col("score") <= 0)
        .select(
            *SESSION_KEY,
            "score",
            F.posexplode(lowest_contributions).alias("rank", "reason"),
        )
        .select(
            *SESSION_KEY, "score", (F.col("rank") + 1).alias("position"), "reason.*"
        )
        .where(F.col("term") < 0)
    )
    return catalog.name_slots(reasons).select(
        *SESSION_KEY, "score", "position", "op", F.col("term").alias("contribution")
    )


def logistic_weight_table(train: Examples, catalog: Catalog) -> DataFrame:
    """Return each op's weight in the converged logistic regression, with the mean log loss."""
    rows = []
    if train.has_both_labels:
        model = fit_logistic(train)
        rows = [
            (op, slot, model.weights[slot], model.log_loss, train.size)
            for slot, op in enumerate(catalog.ops)
        ]
    schema = "op string, slot int, weight double, log_loss double, n_train bigint"
    return create_local_df(train.rows.sparkSession, rows, schema)


def bayes_parameter_table(train: Examples, catalog: Catalog) -> DataFrame:
    """Return each label's log prior and each op's smoothed log probability given the label."""
    rows = []
    if model := BAYES.fit(train):
        class_params = zip(
            LABELS, model.pi.toArray(), model.theta.toArray(), strict=True
        )
        rows = [
            (label, op, train.counts[label], log_prior, log_prob)
            for label, log_prior, log_probs in class_params
            for op, log_prob in zip(catalog.ops, log_probs, strict=True)
        ]
    schema = (
        "label double, op string, n_sessions bigint, log_prior double, log_share double"
    )
    return create_local_df(train.rows.sparkSession, rows, schema)


def forest_importance_table(train: Examples, catalog: Catalog) -> DataFrame:
    """Return each op's normalized Gini importance in the random forest, and its rank."""
    rows = []
    if model := FOREST.fit(train):
        importances = model.featureImportances.toArray()
        ranked_slots = sorted(
            range(catalog.width), key=lambda slot: (-importances[slot], slot)
        )
        rows = [
            (catalog.ops[slot], slot, importances[slot], position)
            for position, slot in enumerate(ranked_slots, start=1)
        ]
    schema = "op string, slot int, importance double, position int"
    return create_local_df(train.rows.sparkSession, rows, schema)


def tree_rule_table(train: Examples, catalog: Catalog) -> DataFrame:
    """Return the decision tree as one row per node.

    The root is node 1. Node k routes a session to 2k if its feature value for ``op`` is at most
    ``threshold``, and to 2k + 1 otherwise. Both columns are null for leaves.
    """
    spark, rows = train.rows.sparkSession, []
    if model := TREE.fit(train):
        # PySpark does not expose the nodes (at most 2,047), so read them from the saved model.
        model_path = scratch_folder(spark, "tree")
        model.save(model_path)
        nodes = {
            node.id: node for node in spark.read.parquet(f"{model_path}/data").collect()
        }

        def walk(node_id: int, heap_index: int) -> Iterator[tuple]:
            node = nodes[node_id]
            node_stats = (
                node.rawCount,
                int(node.impurityStats[int(PLUGIN_LABEL)]),
                node.prediction,
            )
            if node.leftChild < 0:
                yield heap_index, None, None, *node_stats
                return
            [threshold] = node.split.leftCategoriesOrThreshold
            yield heap_index, catalog.ops[
                node.split.featureIndex
            ], threshold, *node_stats
            yield from walk(node.leftChild, 2 * heap_index)
            yield from walk(node.rightChild, 2 * heap_index + 1)

        rows = list(walk(0, 1))
    schema = "node int, op string, threshold double, n_train bigint, n_plugin bigint, prediction double"
    return create_local_df(spark, rows, schema)
