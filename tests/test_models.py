"""Tests for fitted models, using NumPy reference implementations and held-out sessions."""

from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cheatsift.models import experiments, explain, logistic
from cheatsift.models.classifiers import BAYES, CLASSIFIERS, LOGISTIC, SCORE, SVM, TREE
from cheatsift.models.clusters import cluster_play_styles
from cheatsift.models.training_data import Examples, Split, materialize_examples
from cheatsift.models.unlisted import estimate_unlisted
from cheatsift.plans import training
from cheatsift.plans.game_data import GameData
from cheatsift.runtime import create_local_df
from cheatsift.sinks.reports import ReportStore
from tests import brute_force
from tests.compare import assert_rows
from tests.made_up import ACTIONS, OPS

UNUSED_OP = "5399999"
SCRIPTED_OPS = ACTIONS[:3]


@dataclass
class Arrays:
    """Examples collected to the driver as NumPy arrays, sorted by player and date."""

    keys: list[tuple[str, str]]
    x: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, examples: DataFrame) -> "Arrays":
        rows = sorted(examples.select("player", "d", "features", "label").collect())
        x, labels = (
            np.array([row[name] for row in rows]) for name in ("features", "label")
        )
        return cls([row[:2] for row in rows], x, labels)

    def column(self, df: DataFrame, name: str) -> np.ndarray:
        """Return a column in key order. ``df`` must contain exactly one row per example."""
        rows = sorted(df.select("player", "d", name).collect())
        assert [row[:2] for row in rows] == self.keys
        return np.array([row[name] for row in rows])


@pytest.fixture(scope="module")
def train(split) -> Arrays:
    return Arrays.of(split.train.rows)


@pytest.fixture(scope="module")
def held_out(split) -> Arrays:
    return Arrays.of(split.test.rows)


@pytest.fixture(scope="module")
def sample_split(spark, sample_root) -> Split:
    return GameData(spark, f"{sample_root}/sf0.1").split()


def in_slot_order(table: DataFrame) -> list:
    rows = sorted(table.collect(), key=lambda row: row.slot)
    assert [row.op for row in rows] == OPS
    return rows


def gini(n: int, n_plugin: int) -> float:
    """Return a node's Gini impurity, weighted by its session count."""
    return 2 * n_plugin * (n - n_plugin) / n


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifier_meets_quality_threshold_on_sample_data(sample_split, name):
    classifier = CLASSIFIERS[name]
    predictions_df = classifier.answer(
        classifier.fit(sample_split.train), sample_split.test.rows
    )
    values, labels = np.array(
        predictions_df.select(classifier.answer_column, "label").collect()
    ).T
    if classifier.answer_column == SCORE:
        assert brute_force.auc(values, labels) >= 0.9
    else:
        assert np.mean(brute_force.recall_by_class(values, labels)) >= (
            0.5 if name == "bayes" else 0.72
        )


def test_class_weights_give_high_recall_for_both_classes(sample_split):
    predictions_df = experiments.predict_with_class_weights(sample_split)
    scores, predictions, labels = np.array(
        predictions_df["score", "prediction", "label"].collect()
    ).T
    assert (predictions == (scores > 0.5)).all()
    assert min(brute_force.recall_by_class(predictions, labels)) >= 0.82


def test_clustering_reduces_inertia_on_sample_data(sample_split):
    distances = np.array(
        cluster_play_styles(sample_split.train)["cluster", "distance"].collect()
    )
    x = Arrays.of(sample_split.train.rows).x
    assert set(distances[:, 0]) == set(range(8))
    assert (distances[:, 1] ** 2).sum() <= 0.87 * ((x - x.mean(axis=0)) ** 2).sum()


def test_forest_importances_correlate_with_best_split_gains(
    spark, sample_root, sample_split
):
    sample = Arrays.of(sample_split.train.rows)
    gains = []
    n = len(sample.labels)
    n_plugin = (sample.labels == 0).sum()
    for values in sample.x.T:
        order = np.argsort(values)
        n_left = np.flatnonzero(np.diff(values[order])) + 1
        n_plugin_left = np.cumsum(sample.labels[order] == 0)[n_left - 1]
        child_impurity = gini(n_left, n_plugin_left) + gini(
            n - n_left, n_plugin - n_plugin_left
        )
        gains.append((gini(n, n_plugin) - child_impurity).max(initial=0))
    catalog = GameData(spark, f"{sample_root}/sf0.1").catalog
    table = explain.forest_importance_table(sample_split.train, catalog).orderBy("slot")
    assert np.corrcoef(gains, [row.importance for row in table.collect()])[0, 1] >= 0.6


def test_models_retrained_on_saved_features_meet_quality_thresholds(
    spark, sample_root, tmp_path
):
    summary = training.retrain_from_saved_features(
        spark, f"{sample_root}/sf0.1", str(tmp_path)
    )
    metrics = {(row.model, row.metric): row.value for row in summary.collect()}
    class_counts = spark.read.csv(f"{tmp_path}/runs/*/class_counts", header=True).where(
        "split = 'test'"
    )
    assert min(metrics["svm", "AUC"], metrics["logistic", "AUC"]) >= 0.9
    assert metrics["tree", "accuracy"] > max(
        float(row.share) for row in class_counts.collect()
    )


def test_svm_weights_minimize_objective(split, catalog, train):
    rows = in_slot_order(explain.svm_weight_table(split.train, catalog))
    weights = np.array([row.weight for row in rows])
    reference_weights = brute_force.fit_reference_svm(train.x, train.labels, 0.01)
    objective, reference_objective = (
        brute_force.svm_objective(train.x, train.labels, w, 0.01)
        for w in (weights, reference_weights)
    )
    assert (
        rows[0].objective == pytest.approx(objective)
        and objective <= 1.005 * reference_objective
    )
    assert weights[OPS.index(UNUSED_OP)] == 0 and rows[0].n_train == len(train.keys)


def test_logistic_weights_minimize_log_loss(split, catalog, train):
    rows = in_slot_order(explain.logistic_weight_table(split.train, catalog))
    weights = np.array([row.weight for row in rows])
    reference_weights = brute_force.fit_reference_logistic(train.x, train.labels)
    loss, reference_loss = (
        brute_force.log_loss(train.x, train.labels, w)
        for w in (weights, reference_weights)
    )
    assert rows[0].log_loss == pytest.approx(loss) and loss <= reference_loss + 0.001
    assert weights[OPS.index(UNUSED_OP)] == 0


@pytest.mark.parametrize(
    "plugin_vector, least_loss",
    [
        ([0.6, 0.8, 0.0], -0.25 * np.log(0.25) - 0.75 * np.log(0.75)),
        ([0.8, 0.6, 0.0], 0.0),
    ],
    ids=["all alike", "separable"],
)
def test_logistic_weights_on_degenerate_sessions(spark, plugin_vector, least_loss):
    rows = [(0.0, plugin_vector), *[(1.0, [0.6, 0.8, 0.0])] * 3]
    examples = create_local_df(spark, rows, "label double, features array<double>")
    model = logistic.fit_logistic(Examples.of(materialize_examples(examples), width=3))
    assert model.log_loss == pytest.approx(least_loss, abs=1e-5)
    assert np.isfinite(model.weights).all() and model.weights[2] == 0


def make_examples(spark, x: np.ndarray, labels: np.ndarray) -> Examples:
    df = create_local_df(
        spark, zip(labels, x.tolist()), "label double, features array<double>"
    )
    return Examples.of(materialize_examples(df), x.shape[1])


@pytest.mark.parametrize("width", [2, 1024, 1025])
def test_linear_models_fit_constant_features_across_vector_sizes(spark, width):
    """Each session has one login, one logout and no other ops; 10% are labelled as plugin use."""
    x = np.zeros((200, width))
    x[:, [0, -1]] = 0.5**0.5
    examples = make_examples(spark, x, (np.arange(200) % 10 > 0).astype(float))

    svm_model = SVM.fit(examples)
    assert svm_model.objective == pytest.approx(0.1 * 2 + 0.005, rel=0.002)
    assert not svm_model.weights[1:-1].any()
    min_loss = -0.1 * np.log(0.1) - 0.9 * np.log(0.9)
    assert logistic.fit_logistic(examples).log_loss == pytest.approx(min_loss, abs=1e-5)
    prediction = LOGISTIC.answer(LOGISTIC.fit(examples), examples.rows).first()
    assert prediction.score == pytest.approx(0.9, abs=0.005)


def test_solvers_converge_with_far_more_features_than_search_directions(spark, caplog):
    rng = np.random.default_rng(1)
    style_rates = rng.gamma(0.3, 1, (12, 300)) / np.arange(1, 301) ** 0.3
    style_ids = rng.integers(12, size=3000)
    x = brute_force.normalize_vectors(
        np.column_stack([rng.poisson(style_rates[style_ids]), np.ones((3000, 2))])
    )
    labels = (rng.random(3000) < np.where(style_ids < 3, 0.3, 0.85)).astype(float)
    examples = make_examples(spark, x, labels)

    reference_weights = brute_force.fit_reference_svm(x, labels, 0.01, n_passes=40)
    assert SVM.fit(examples).objective <= 1.005 * brute_force.svm_objective(
        x, labels, reference_weights, 0.01
    )
    reference_loss = brute_force.log_loss(
        x, labels, brute_force.fit_reference_logistic(x, labels)
    )
    assert (
        logistic.fit_logistic(examples, tolerance=1e-5).log_loss
        <= reference_loss + 0.001
    )
    assert "without converging" not in caplog.text


@pytest.mark.parametrize(
    "query, to_margin",
    [
        (training.svm_train_evaluate, lambda score: score),
        (training.logistic_train_evaluate, lambda p: np.log(p / (1 - p))),
    ],
    ids=["svm", "logistic"],
)
def test_linear_models_have_no_intercept_and_report_auc(
    spark, world_dir, held_out, tmp_path, query, to_margin
):
    scores = held_out.column(query(spark, world_dir, str(tmp_path)), "score")
    weights = np.linalg.lstsq(held_out.x, to_margin(scores), rcond=None)[0]
    assert held_out.x @ weights == pytest.approx(to_margin(scores), abs=1e-4)

    [report_path] = tmp_path.rglob("*.csv")
    metrics = dict(line.split(",") for line in report_path.read_text().splitlines())
    assert float(metrics["AUC"]) == pytest.approx(
        brute_force.auc(scores, held_out.labels)
    )


def test_exported_rules_match_decision_tree(split, catalog, train, held_out):
    nodes = {
        row.node: row for row in explain.tree_rule_table(split.train, catalog).collect()
    }

    def get_decision_path(vector: np.ndarray) -> list[int]:
        node_ids = [1]
        while (node := nodes[node_ids[-1]]).op is not None:
            node_ids.append(
                2 * node.node + int(vector[OPS.index(node.op)] > node.threshold)
            )
        return node_ids

    paths = [get_decision_path(vector) for vector in train.x]
    for node_id, node in nodes.items():
        labels = train.labels[[node_id in path for path in paths]]
        assert (node.n_train, node.n_plugin) == (len(labels), (labels == 0).sum())
        assert (labels == node.prediction).mean() >= 0.5
        if node.op is not None:
            children = (nodes[2 * node_id], nodes[2 * node_id + 1])
            child_impurity = sum(
                gini(child.n_train, child.n_plugin) for child in children
            )
            assert child_impurity < gini(node.n_train, node.n_plugin)

    predictions_df = TREE.answer(TREE.fit(split.train), split.test.rows)
    rule_predictions = [
        nodes[get_decision_path(vector)[-1]].prediction for vector in held_out.x
    ]
    assert (
        len(nodes) > 1
        and held_out.column(predictions_df, "prediction").tolist() == rule_predictions
    )


def test_forest_importances_are_ranked_and_sum_to_one(split, catalog):
    rows = in_slot_order(explain.forest_importance_table(split.train, catalog))
    ranked = sorted(rows, key=lambda row: (-row.importance, row.slot))
    assert [row.position for row in ranked] == list(range(1, len(OPS) + 1))
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert (ranked[-1].op, ranked[-1].importance) == (UNUSED_OP, 0)


def test_suspect_explanations_list_most_negative_contributions(
    split, catalog, held_out
):
    expected = []
    for key, contributions in zip(
        held_out.keys, held_out.x * SVM.fit(split.train).weights, strict=True
    ):
        expected += [
            (
                *key,
                float(contributions.sum()),
                position,
                OPS[slot],
                float(contributions[slot]),
            )
            for position, slot in enumerate(np.argsort(contributions)[:3], start=1)
            if contributions.sum() <= 0 and contributions[slot] < 0
        ]
    assert {row[4] for row in expected if row[3] == 1} <= set(SCRIPTED_OPS) and expected
    assert_rows(
        explain.explain_suspects(split.train, split.test.rows, catalog), expected
    )


def test_penalty_search_selects_highest_validation_auc(split):
    rows = experiments.search_svm_penalty(split.train).collect()
    fit_set = Arrays.of(split.train.rows.where("bucket < 50"))
    validation_set = Arrays.of(split.train.rows.where("bucket >= 50"))
    for row in rows:
        weights = np.array(row.weights)
        objective, reference_objective = (
            brute_force.svm_objective(fit_set.x, fit_set.labels, w, row.penalty)
            for w in (
                weights,
                brute_force.fit_reference_svm(fit_set.x, fit_set.labels, row.penalty),
            )
        )
        assert objective <= 1.005 * reference_objective
        assert (row.n_fit, row.n_validate) == (
            len(fit_set.keys),
            len(validation_set.keys),
        )
        auc = brute_force.auc(validation_set.x @ weights, validation_set.labels)
        assert row.validation_auc == pytest.approx(auc, abs=0.005)
    best = max(rows, key=lambda row: (row.validation_auc, row.penalty))
    assert len(rows) == 3 and [row for row in rows if row.chosen] == [best]


def test_cross_validation_has_no_label_leakage(data):
    examples = data.examples()
    scored = experiments.cross_validate_by_player(examples, data.catalog.width)
    rows = scored.collect()
    assert all(row.fold == brute_force.bucket(f"{row.player}|22", 5) for row in rows)
    assert (
        brute_force.auc([row.score for row in rows], [row.label for row in rows]) > 0.85
    )

    in_first_fold = F.col("player").isin([row.player for row in rows if row.fold == 0])
    label = F.when(in_first_fold, 1 - F.col("label")).otherwise(F.col("label"))
    rescored = experiments.cross_validate_by_player(
        examples.withColumn("label", label), data.catalog.width
    )
    before, after = (
        result.where("fold = 0").drop("label") for result in (scored, rescored)
    )
    assert_rows(after, before.collect())


def test_auc_and_aupr_are_saved_for_each_fold(spark, world_dir, tmp_path):
    rows = training.player_fold_cross_validation(
        spark, world_dir, str(tmp_path)
    ).collect()
    [run_stamp] = {
        path.name.partition("=")[2] for path in tmp_path.glob("reports/*/run_stamp=*")
    }
    reports = ReportStore(spark, f"{tmp_path}/reports")
    for fold in range(5):
        metrics = dict(
            reports.read_metrics(f"logistic_fold{fold}", run_stamp)
            .drop("model")
            .collect()
        )
        scores, labels = zip(
            *((row.score, row.label) for row in rows if row.fold == fold)
        )
        assert metrics["AUC"] == pytest.approx(brute_force.auc(scores, labels))
        assert 0.8 < metrics["AUPR"] <= 1


def test_sessions_are_assigned_to_nearest_centroid(split, train):
    assignments = cluster_play_styles(split.train)
    clusters, distances, plugin_shares = (
        train.column(assignments, name)
        for name in ("cluster", "distance", "plugin_share")
    )
    centroids = np.array([train.x[clusters == k].mean(axis=0) for k in range(8)])
    centroid_distances = np.linalg.norm(train.x[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(clusters)), clusters]
    )
    assert plugin_shares == pytest.approx(
        [(train.labels[clusters == k] == 0).mean() for k in clusters]
    )
    assert (centroid_distances.argmin(axis=1) == clusters).mean() >= 0.95


def test_estimates_list_coverage_and_corrects_for_unlisted_cheaters(spark):
    rng = np.random.default_rng(6)
    is_cheater = rng.random(8000) < 0.2
    is_listed = is_cheater & (rng.random(8000) < 0.7)
    counts = rng.poisson(np.where(is_cheater[:, None], [20, 20, 2], [4, 4, 15])) + 1
    rows = [
        (f"u{n}", "day", float(not is_listed[n]), vector, True)
        for n, vector in enumerate(brute_force.normalize_vectors(counts).tolist())
    ]
    schema = "player string, d string, label double, features array<double>, date_listed boolean"
    estimate = estimate_unlisted(create_local_df(spark, rows, schema), width=3)
    report = {row.metric: row for row in estimate.collect()}

    assert report["list_coverage"].corrected == pytest.approx(0.7, abs=0.06)
    assert report["plugin_sessions"].as_listed == is_listed.sum()
    assert report["plugin_sessions"].corrected == pytest.approx(
        is_cheater.sum(), rel=0.1
    )
    assert (
        report["plugin_precision"].as_listed
        < 0.8
        < 0.9
        < report["plugin_precision"].corrected
    )


def test_coverage_is_not_estimated_for_identical_features(spark, caplog):
    examples = spark.range(400).selectExpr(
        "string(id) AS player",
        "'day' AS d",
        "double(id % 5 > 0) AS label",
        "array(0.6D, 0.8D) AS features",
        "true AS date_listed",
    )
    assert estimate_unlisted(examples, width=2).isEmpty()
    assert "cannot be estimated" in caplog.text


@pytest.mark.parametrize(
    "table",
    [
        explain.svm_weight_table,
        explain.logistic_weight_table,
        explain.bayes_parameter_table,
        explain.forest_importance_table,
        explain.tree_rule_table,
    ],
)
def test_model_table_is_empty_for_single_class_training_data(split, catalog, table):
    single_class_examples = Examples.of(
        split.train.rows.where("label = 1"), catalog.width
    )
    assert table(single_class_examples, catalog).isEmpty()


def test_naive_bayes_rejects_negative_features(spark):
    rows = [(0.0, [1.0, -1.0]), (1.0, [1.0, 1.0])]
    schema = "label double, features array<double>"
    examples = materialize_examples(create_local_df(spark, rows, schema))
    with pytest.raises(Exception, match="(?i)negative"):
        BAYES.fit(Examples.of(examples, width=2))
