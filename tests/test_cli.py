"""End-to-end tests for every CLI command, using synthetic input files."""

import pytest

from cheatsift.cli import main
from cheatsift.sinks.reports import ReportStore
from tests import brute_force
from tests.compare import assert_rows
from tests.made_up import UNLISTED_DATE, write_parquet

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(capsys):
    """Provide a CLI runner that converts keyword arguments to flags and returns stdout."""

    def run_command(*args: str, **options: object) -> str:
        flags = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        main([*args, *flags])
        return capsys.readouterr().out

    return run_command


def test_detect_then_retrain(run, raw_inputs, tmp_path):
    stdout = run(
        "detect", **vars(raw_inputs), out=tmp_path, run_stamp="first", models="forest"
    )
    assert stdout.count("forest") == 4
    stdout = run(
        "retrain",
        features=tmp_path / "runs/first/features",
        out=tmp_path,
        models="bayes",
    )
    assert stdout.count("bayes") == 4


def test_audit(run, raw_inputs, world, tmp_path):
    inputs = {"logs": raw_inputs.logs, "op_lookup": raw_inputs.op_lookup}
    stdout = run("audit", **inputs, out=tmp_path, audits="total", files=2)
    assert f" {len(brute_force.sessions(world['game_log']))}|" in stdout
    assert len(list(tmp_path.rglob("part-*"))) == 2


def test_train_then_score(run, raw_inputs, tmp_path):
    options = {**vars(raw_inputs), "out": tmp_path, "run_stamp": "march"}
    run("train-model", **options)
    assert UNLISTED_DATE in run("score", **options)


def test_streams_verdicts_with_model_trained_on_exported_features(
    run, raw_inputs, world, tmp_path
):
    run("export-features", **vars(raw_inputs), out=tmp_path)
    run("train-stream-model", features=tmp_path / "features", out=tmp_path)
    write_parquet(tmp_path / "landing" / "0.parquet", "game_log", world["game_log"])
    options = {"op_lookup": raw_inputs.op_lookup, "model": tmp_path / "bayes"}
    stdout = run(
        "stream",
        "verdicts",
        landing=tmp_path / "landing",
        out=tmp_path / "out",
        **options,
    )
    assert "p_plugin" in stdout and "2016-" in stdout


def test_query(run, spark, world, world_dir, tmp_path):
    assert "5300030" in run("query", "op_catalog", data=world_dir)
    run("query", "log_events", data=world_dir, out=tmp_path)
    stored = spark.read.parquet(str(tmp_path / "log_events"))
    assert_rows(stored, brute_force.events(world["game_log"]))


def test_stream_reports_missing_required_option(run, tmp_path):
    with pytest.raises(SystemExit, match="--op-lookup"):
        run("stream", "sessions", landing=tmp_path, out=tmp_path / "out")


def test_help_includes_query_descriptions(run, capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    assert "ban_threshold_choice: The score cuts" in capsys.readouterr().out


def test_model_leaderboard_evaluates_detect_runs(run, spark, raw_inputs, tmp_path):
    for stamp in ("monday", "tuesday", "tuesday"):
        run(
            "detect",
            "--models",
            "svm",
            "bayes",
            **vars(raw_inputs),
            out=tmp_path,
            run_stamp=stamp,
        )
    run("query", "model_leaderboard", data=tmp_path, out=tmp_path)

    leaderboard = spark.read.parquet(f"{tmp_path}/model_leaderboard").collect()
    assert len(leaderboard) == 4 and len({row.n for row in leaderboard}) == 1
    [bayes] = [
        row for row in leaderboard if (row.run_stamp, row.model) == ("tuesday", "bayes")
    ]
    metrics = (
        ReportStore(spark, f"{tmp_path}/reports")
        .read_metrics("bayes", "tuesday")
        .collect()
    )
    assert ("bayes", "accuracy", bayes.accuracy) in metrics
    assert bayes.prev_accuracy == bayes.accuracy


def test_import_query_and_stream_support_custom_log_format(run, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    lines = [
        "2020-05-01 10:00:00 LOGIN|[1000001],u1",
        "2020-05-01 12:30:00 LOGIN|[1000002],u1",
    ]
    (logs / "day.log").write_text("\n".join(lines))
    (tmp_path / "ops.csv").write_text("1000001,1\n1000002,1\n")
    (tmp_path / "list.csv").write_text("")
    inputs = {"logs": logs, "op_lookup": tmp_path / "ops.csv"}
    log_format = {"year": 2020, "login_op": "1000001", "logout_op": "1000002"}

    run(
        "import-inputs",
        **inputs,
        plugin_list=tmp_path / "list.csv",
        out=tmp_path / "tables",
    )
    assert "2.5|usable" in run(
        "query", "player_sessions", data=tmp_path / "tables", **log_format
    )
    assert "[0.4, 0.4]" in run(
        "query", "labelled_features", data=tmp_path / "tables", **log_format
    )
    assert "2.5|usable" in run(
        "stream", "sessions", **inputs, out=tmp_path / "live", **log_format
    )
