"""End-to-end tests for batch jobs, from synthetic log and CSV files to persisted outputs."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from cheatsift.jobs import exports, scoring
from cheatsift.jobs.detection import retrain, run_detection
from cheatsift.jobs.feature_versions import FeatureVersions
from cheatsift.models.classifiers import BAYES, TREE
from cheatsift.operators.catalog import load_catalog
from cheatsift.plans.features import catalog_change_backfill
from cheatsift.sinks import text
from cheatsift.sinks.ownership import UnmanagedPathError
from cheatsift.sinks.reports import ReportStore
from cheatsift.sinks.slots import SlotMismatchError
from cheatsift.sources.raw import read_libsvm_text
from tests import brute_force
from tests.compare import assert_rows
from tests.made_up import OPS, UNLISTED_DATE


def list_part_files(directory: Path) -> list[Path]:
    """List part files recursively. Each write generates new file names."""
    return sorted(directory.rglob("part-*"))


def read_output_lines(directory: Path) -> list[str]:
    return [
        line
        for part in list_part_files(directory)
        for line in part.read_text("utf-8").splitlines()
    ]


def bayes_metrics(
    x: np.ndarray, labels: np.ndarray, is_train: np.ndarray
) -> list[tuple]:
    log_probs = brute_force.bayes_joint_log_likelihood(
        x[is_train], labels[is_train], x[~is_train]
    )
    y_pred = log_probs[:, 1] > log_probs[:, 0]
    y_true = labels[~is_train] == 1
    precision = y_true[y_pred].mean()
    recall = y_pred[y_true].mean()
    metrics = {
        "accuracy": (y_pred == y_true).mean(),
        "precision": precision,
        "recall": recall,
        "f1Measure": 2 * precision * recall / (precision + recall),
    }
    split_sizes = (int(is_train.sum()), len(y_true))
    return [
        ("bayes", metric, float(value), *split_sizes)
        for metric, value in metrics.items()
    ]


def test_feature_export_round_trips_and_is_idempotent(
    spark, world, raw_inputs, tmp_path, caplog
):
    expected = brute_force.labelled_rates(world)
    for _ in range(2):
        assert_rows(exports.export_features(spark, raw_inputs, str(tmp_path)), expected)

    features_dir = tmp_path / "features"
    stored = spark.read.load(str(features_dir), format="libsvm", numFeatures=len(OPS))
    actual = stored.select("label", vector_to_array("features")).collect()
    assert sorted(map(tuple, actual)) == sorted(row[2:] for row in expected)
    assert len(list_part_files(features_dir)) == 5
    assert {line.count(":") for line in read_output_lines(features_dir)} == {len(OPS)}
    assert f"The plugin list lacks ['{UNLISTED_DATE}']" in caplog.text


def test_file_count_scales_with_size_only_in_auto_mode(data, tmp_path, monkeypatch):
    monkeypatch.setattr(text, "MAX_FILE_BYTES", 4000)
    text.write_session_keys(data.sessions(), str(tmp_path / "default"))
    text.write_session_keys(data.sessions(), str(tmp_path / "sized"), n_files="auto")
    text.write_session_keys(data.sessions(), str(tmp_path / "given"), n_files=2)
    assert len(list_part_files(tmp_path / "default")) == 5
    assert (
        len(list_part_files(tmp_path / "sized")) > 5
        and len(list_part_files(tmp_path / "given")) == 2
    )
    assert sorted(read_output_lines(tmp_path / "sized")) == sorted(
        read_output_lines(tmp_path / "given")
    )


def test_strict_mode_rejects_unlisted_dates(spark, raw_inputs, tmp_path):
    with pytest.raises(exports.UnlistedDatesError, match=UNLISTED_DATE):
        exports.export_features(spark, raw_inputs, str(tmp_path), strict_dates=True)
    assert not list_part_files(tmp_path)


def test_unmanaged_directory_is_not_overwritten(data, tmp_path):
    notes = tmp_path / "events" / "notes.txt"
    notes.parent.mkdir()
    notes.write_text("keep me")
    with pytest.raises(UnmanagedPathError):
        exports.write_events(data.log, data.catalog, str(tmp_path))
    assert notes.read_text() == "keep me"


def test_write_events_is_idempotent(data, world, tmp_path):
    exports.write_events(data.log, data.catalog, str(tmp_path))
    events = brute_force.events(world["game_log"])
    assert_rows(exports.write_events(data.log, data.catalog, str(tmp_path)), events)
    assert {part.parent.name for part in list_part_files(tmp_path)} == {
        f"d={event.d}" for event in events
    }


def test_audits_cover_each_stage_and_sort_durations_descending(
    spark, world, raw_inputs, tmp_path
):
    expected = []
    for key, session in brute_force.sessions(world["game_log"]).items():
        *_, hours, status = brute_force.compute_session_totals(session)
        expected.append(("total", *key, None))
        if status != "unbalanced":
            expected += [("valid", *key, None), ("valid_duration", *key, hours)]
        if status == "usable":
            expected.append(("valid_duration_positive", *key, hours))

    audits = exports.export_audits(
        spark, raw_inputs.logs, raw_inputs.op_lookup, str(tmp_path)
    )
    assert_rows(audits, expected)
    assert {len(list_part_files(tmp_path / name)) for name in exports.AUDITS} == {5}
    for name in ("valid_duration", "valid_duration_positive"):
        durations = [
            float(line[:-1].rpartition(",")[2])
            for line in read_output_lines(tmp_path / name)
        ]
        assert durations == sorted(durations, reverse=True)


def test_audits_can_be_disabled(spark, raw_inputs, tmp_path):
    paths = (raw_inputs.logs, raw_inputs.op_lookup, str(tmp_path))
    assert exports.export_audits(spark, *paths, audits=[]).isEmpty()
    exports.export_audits(spark, *paths, audits=["valid"])
    assert {part.parent.name for part in list_part_files(tmp_path)} == {"valid"}
    with pytest.raises(ValueError, match="Unknown audits"):
        exports.export_audits(spark, *paths, audits=["all"])


def test_detection_run_reports_four_models(spark, world, raw_inputs, tmp_path):
    summary = run_detection(spark, raw_inputs, str(tmp_path), "run1")

    players, dates, labels, rates = zip(*brute_force.labelled_rates(world), strict=True)
    buckets = [
        brute_force.bucket(f"{p}|{d}|22", 100)
        for p, d in zip(players, dates, strict=True)
    ]
    is_train = np.array(buckets) < 70
    expected = bayes_metrics(
        brute_force.normalize_vectors(rates), np.array(labels), is_train
    )
    assert_rows(summary.where("model = 'bayes'"), expected)

    metrics = {(row.model, row.metric): row.value for row in summary.collect()}
    assert len(metrics) == 12 and min(metrics.values()) > 0.8
    assert len(read_output_lines(tmp_path / "runs/run1/features")) == len(labels)
    assert len(read_output_lines(tmp_path / "runs/run1/class_counts")) == 1 + 4
    reports = ReportStore(spark, str(tmp_path / "reports"))
    assert not any(
        reports.read_curves(model, "run1").isEmpty() for model in ("svm", "logistic")
    )


def test_restart_rewrites_only_incomplete_outputs(spark, raw_inputs, tmp_path):
    def run(stamp: str) -> list:
        return run_detection(
            spark, raw_inputs, str(tmp_path), stamp, classifiers=[TREE, BAYES]
        ).collect()

    run("other")
    first_summary = run("stopped")
    features_dir = tmp_path / "runs/stopped/features"
    expected = sorted(read_output_lines(features_dir))
    files_before = list_part_files(tmp_path)

    # Simulate an interrupted run: features are partially written and the last report is missing.
    [bayes_report] = list_part_files(tmp_path / "reports/model=bayes/run_stamp=stopped")
    files_to_rewrite = {bayes_report, *list_part_files(features_dir)}
    for path in (
        bayes_report,
        features_dir / "_SUCCESS",
        list_part_files(features_dir)[0],
    ):
        path.unlink()

    assert run("stopped") == first_summary
    assert sorted(read_output_lines(features_dir)) == expected
    assert set(files_before) - set(list_part_files(tmp_path)) == files_to_rewrite


def test_retrain_requires_only_exported_features(spark, raw_inputs, tmp_path):
    exports.export_features(spark, raw_inputs, str(tmp_path))
    lines = read_libsvm_text(spark, str(tmp_path / "features"))
    summary = retrain(lines, str(tmp_path), classifiers=[BAYES], width=len(OPS))

    ids, texts = zip(*lines.collect(), strict=True)
    parsed = np.array(
        [[float(pair.split(":")[-1]) for pair in line.split()] for line in texts]
    )
    is_train = np.array([brute_force.bucket(f"{n}|22", 100) < 70 for n in ids])
    x = brute_force.normalize_vectors(parsed[:, 1:])
    labels = parsed[:, 0]
    assert_rows(summary, bayes_metrics(x, labels, is_train))


def test_saved_model_flags_suspects_on_unlisted_dates(spark, data, world, tmp_path):
    examples = scoring.build_scoring_examples(
        data.events(), data.catalog, data.plugin_list
    )
    stamp = scoring.train_model(examples, data.catalog, str(tmp_path))
    scores = scoring.score_unchecked_dates(examples, data.catalog, str(tmp_path), stamp)

    _, dates, labels, rates = map(
        np.array, zip(*sorted(brute_force.labelled_rates(world)))
    )
    x = brute_force.normalize_vectors(rates)
    is_train = dates != UNLISTED_DATE
    expected = x[~is_train] @ brute_force.fit_reference_svm(
        x[is_train], labels[is_train], 0.01
    )
    rows = sorted(scores.collect())
    assert np.abs([row.score for row in rows] - expected).mean() < 0.05
    assert {(row.d, row.n_train) for row in rows} == {(UNLISTED_DATE, is_train.sum())}

    stored = spark.read.parquet(f"{tmp_path}/suspects/{stamp}/d={UNLISTED_DATE}")
    assert_rows(stored, [(row.player, row.score) for row in rows if row.score <= 0])

    updated_catalog = load_catalog(data.table("op_lookup_next"))
    with pytest.raises(SlotMismatchError, match="5300044"):
        scoring.score_unchecked_dates(examples, updated_catalog, str(tmp_path), stamp)


def test_catalog_backfill_preserves_previous_feature_version(
    spark, world, world_dir, tmp_path
):
    catalog_change_backfill(spark, world_dir, str(tmp_path))
    versions = FeatureVersions(spark, str(tmp_path))
    assert_rows(versions.read(1).drop("counts"), brute_force.labelled_rates(world))
    assert versions.ops(1) == OPS and "5300099" in versions.ops(2)
