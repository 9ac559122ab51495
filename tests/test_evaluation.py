"""Tests for ROC and PR curves, AUC and AUPR, prediction metrics and report storage."""

import math
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from cheatsift.operators import curves
from cheatsift.operators.evaluation import compute_prediction_metrics
from cheatsift.runtime import create_local_df
from cheatsift.sinks.reports import ReportStore, resolve_run_stamp
from tests.compare import assert_rows

SCORES = [(0.9, 1.0), (0.8, 0.0), (0.8, 1.0), (0.3, 0.0)]
INVALID_SCORES = [
    (None, 1.0),
    (math.nan, 0.0),
    (math.inf, 1.0),
    (0.5, None),
    (0.5, 2.0),
]
EXPECTED_CURVE = [
    (0.9, 1, 0, 1.0, 0.5, 2 / 3),
    (0.8, 2, 1, 2 / 3, 1.0, 0.8),
    (0.3, 2, 2, 0.5, 1.0, 2 / 3),
]


def points_of(spark, scores):
    return curves.compute_curve_points(
        create_local_df(spark, scores, "score double, label double"), []
    )


def compute_downsampled_roc(spark, scores):
    df = create_local_df(spark, scores, "score double, label double")
    return curves.downsample_roc_curves(curves.compute_coarse_curve_points(df, []), [])


def make_noisy_scores(n: int, ordinary_share: float = 0.8) -> list[tuple[float, float]]:
    """Generate noisy (score, label) pairs, about a third of which have the same score."""
    rng = random.Random(5)
    labels = [float(rng.random() < ordinary_share) for _ in range(n)]
    return [
        (0.25 if rng.random() < 1 / 3 else rng.gauss(label, 1), label)
        for label in labels
    ]


def test_curve_matches_hand_computed_values(spark):
    points = points_of(spark, SCORES + INVALID_SCORES)
    assert_rows(curves.compute_threshold_curve(points, []), EXPECTED_CURVE)
    assert_rows(curves.compute_curve_areas(points, []), [(4, 2, 0.875, 11 / 12)])


def test_pr_curve_can_start_at_precision_one(spark):
    points = points_of(spark, [(0.0, 1.0), (-0.0, 0.0)])
    assert_rows(curves.compute_curve_areas(points, []), [(2, 1, 0.5, 0.5)])
    assert_rows(
        curves.compute_curve_areas(points, [], first_precision=1.0), [(2, 1, 0.5, 0.75)]
    )


@pytest.mark.parametrize("label", [0.0, 1.0])
def test_auc_and_aupr_equal_label_for_single_class_input(spark, label):
    scores = [(0.1, label), (0.2, label)]
    points = points_of(spark, scores)
    assert_rows(
        curves.compute_curve_areas(points, []).select("auc", "aupr"), [(label, label)]
    )
    approx_areas = compute_downsampled_roc(spark, scores).select(
        "approx_auc", "approx_aupr"
    )
    assert_rows(approx_areas, [(label, label)])


@pytest.mark.usefixtures("many_tasks")
def test_auc_and_aupr_match_spark_evaluator(spark):
    scores = create_local_df(
        spark, make_noisy_scores(5000), "score double, label double"
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    metrics = ("areaUnderROC", "areaUnderPR")
    expected = [evaluator.setMetricName(metric).evaluate(scores) for metric in metrics]
    areas = curves.compute_curve_areas(curves.compute_curve_points(scores, []), [])
    assert_rows(areas.select("auc", "aupr"), [expected])


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "ordinary_share, digits",
    [(0.8, 9), (0.8, 1), (0.002, 9), (0.998, 9)],
    ids=["one large tie", "only ties", "rare ordinary players", "rare plugin users"],
)
def test_downsampled_roc_keeps_exact_points_and_approximates_areas(
    spark, ordinary_share, digits
):
    scores = [
        (round(x, digits), label)
        for x, label in make_noisy_scores(40_000, ordinary_share)
    ]
    roc = compute_downsampled_roc(spark, scores + INVALID_SCORES).first()

    values, labels = np.array(scores).T
    thresholds = [*values, math.inf]
    by_label = (np.sort(values[labels == label]) for label in (0, 1))
    exact = set(
        zip(*((len(xs) - np.searchsorted(xs, thresholds)) / len(xs) for xs in by_label))
    )
    points = list(zip(roc.fpr, roc.recall, strict=True))
    assert roc.n == len(scores) and 30 < len(points) <= 1002
    assert set(points) <= exact and (points[0], points[-1]) == ((0, 0), (1, 1))
    assert roc.fpr == sorted(roc.fpr) and roc.recall == sorted(roc.recall)
    assert roc.approx_auc == pytest.approx(np.trapezoid(roc.recall, roc.fpr))

    areas = curves.compute_curve_areas(points_of(spark, scores), []).first()
    assert roc.approx_auc == pytest.approx(areas.auc, abs=0.002)
    assert roc.approx_aupr == pytest.approx(areas.aupr, abs=0.002)


def test_ban_threshold_selection_handles_non_monotonic_precision(spark):
    scores = [
        (0.0, 1.0),
        *((float(n), 0.0) for n in range(1, 10)),
        (10.0, 1.0),
        (11.0, 1.0),
    ]
    expected = [(80, 9.0, 10, 9, 1.0), (90, 9.0, 10, 9, 1.0), (99, None, 0, 0, None)]
    assert_rows(curves.select_ban_thresholds(points_of(spark, scores), []), expected)


def test_prediction_metrics_use_ordinary_players_as_positive_class(spark):
    mixed = [
        (1.0, 1.0),
        (1.0, 0.0),
        (0.0, 1.0),
        (0.0, 0.0),
        (1.0, 1.0),
        (None, 1.0),
        (0.5, 1.0),
    ]
    rows = [*(("mixed", *row) for row in mixed), ("accuses all", 0.0, 1.0)]
    predictions = create_local_df(
        spark, rows, "model string, prediction double, label double"
    )
    expected = [
        ("mixed", 5, 0.6, 2 / 3, 2 / 3, 2 / 3),
        ("accuses all", 1, 0.0, math.nan, 0.0, math.nan),
    ]
    assert_rows(compute_prediction_metrics(predictions, ["model"]), expected)


def test_overwriting_report_preserves_other_runs(spark, tmp_path):
    def make_results_df(column, run, model, rows):
        schema = f"run_stamp string, model string, {column} double, label double"
        return create_local_df(spark, [(run, model, *row) for row in rows], schema)

    reports = ReportStore(spark, str(tmp_path))
    first, second = (make_results_df("score", run, "svm", SCORES) for run in ("1", "2"))
    reports.write_scores(first.union(second))
    reports.write_predictions(make_results_df("prediction", "1", "tree", [(0.0, 1.0)]))
    reports.write_scores(make_results_df("score", "2", "svm", [(7.0, 1.0)]))

    assert_rows(
        reports.read_metrics("svm", "1"),
        [("svm", "AUC", 0.875), ("svm", "AUPR", 11 / 12)],
    )
    assert_rows(reports.read_curves("svm", "1"), EXPECTED_CURVE)
    assert_rows(reports.read_curves("svm", "2"), [(7.0, 1, 0, 1.0, 1.0, 1.0)])
    expected = [
        ("accuracy", 0.0),
        ("precision", math.nan),
        ("recall", 0.0),
        ("f1Measure", math.nan),
    ]
    assert_rows(reports.read_metrics("tree", "1").drop("model"), expected)
    assert len(list(Path(tmp_path).rglob("*.csv"))) == 3
    assert reports.is_finished("tree", "1") and not reports.is_finished("tree", "2")


def test_reports_support_run_stamps_that_are_unsafe_directory_names(spark, tmp_path):
    runs = ["", "__HIVE_DEFAULT_PARTITION__", "../up", "*", "玩", "r" * 300]
    rows = [(run, "tree", float(n % 2), 1.0) for n, run in enumerate(runs)]
    schema = "run_stamp string, model string, prediction double, label double"
    reports = ReportStore(spark, str(tmp_path / "reports"))
    metrics = reports.write_predictions(create_local_df(spark, rows, schema))

    assert_rows(
        metrics.select("run_stamp", "model", "accuracy"), [row[:3] for row in rows]
    )
    for run, model, accuracy, _ in rows:
        assert (model, "accuracy", accuracy) in reports.read_metrics(
            model, run
        ).collect()


def test_run_stamp_rejects_path_traversal():
    assert len(resolve_run_stamp(None)) == 14
    with pytest.raises(ValueError):
        resolve_run_stamp("../elsewhere")
