"""Tests for streaming jobs on a synthetic out-of-order log, with restarts and injected failures."""

from collections import defaultdict
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from cheatsift.operators import libsvm
from cheatsift.operators.catalog import load_catalog
from cheatsift.plans import logs_sql
from cheatsift.runtime import create_local_df
from cheatsift.sinks.slots import SlotMismatchError
from cheatsift.sources.tables import stream_table
from cheatsift.streaming import sessions
from cheatsift.streaming.base import MissingCheckpointError, StreamingJob
from cheatsift.streaming.ingest import LogIngest
from cheatsift.streaming.ledger import union_lines_and_reports
from cheatsift.streaming.monitors import BurstAlerts, HourlyOpCounts
from cheatsift.streaming.online_model import OnlineModel
from cheatsift.streaming.resends import ResendFilter
from cheatsift.streaming.spells import ActivitySpells
from tests import brute_force
from tests.compare import assert_rows, connect
from tests.faults import failing_commit
from tests.made_up import (
    ACTIONS,
    LOGIN,
    LOGOUT,
    OPS,
    UNLISTED_DATE,
    line,
    make_log_df,
    write_parquet,
)

MINUTE_MS = 60_000
LINES_AND_REPORTS_SCHEMA = "line string, report struct<player: string, d: string>"


@pytest.fixture
def replay(spark, world, tmp_path: Path) -> Callable[..., StreamingJob]:
    """Run a job on two batches, each a random half of the rows, restarting it in between.

    If ``crash_after`` is set, the second batch fails after that many table writes and is retried.
    """

    def stage_batch(table: str, batch_index: int) -> DataFrame:
        write_parquet(
            tmp_path / table / f"{batch_index}.parquet",
            table,
            world[table][batch_index::2],
        )
        return stream_table(spark, str(tmp_path / table), table)

    def run_job(
        job_class, *job_args, crash_after=None, with_reports=False
    ) -> StreamingJob:
        for batch_index in (0, 1):
            stream_df = stage_batch("game_log", batch_index)
            if with_reports:
                stream_df = union_lines_and_reports(
                    stream_df, stage_batch("plugin_list", batch_index)
                )
            job = job_class(spark, str(tmp_path / "out"), *job_args)
            if batch_index and crash_after is not None:
                expect_failure = pytest.raises(
                    StreamingQueryException, match="made-up outage"
                )
                with failing_commit(crash_after), expect_failure:
                    job.run(stream_df)
            job.run(stream_df)
        return job

    return run_job


@pytest.fixture(scope="module")
def events(world) -> list[brute_force.Event]:
    return brute_force.events(world["game_log"])


def feed_batches(spark, job, batches: list[list[str]]) -> list[brute_force.Event]:
    """Apply batches of one player's action timestamps directly to a job and return all events."""
    log_batches = [
        [line(timestamp, ACTIONS[0], "u1") for timestamp in batch] for batch in batches
    ]
    for batch_id, lines in enumerate(log_batches):
        job.apply(make_log_df(spark, lines), batch_id)
    return brute_force.events(
        (0, None, None, text) for lines in log_batches for text in lines
    )


def brute_force_activity_periods(events: list[brute_force.Event]) -> list[tuple]:
    periods = []
    for player, event_ms in sorted((event.player, event.ms) for event in events):
        if (
            periods
            and periods[-1][0] == player
            and event_ms - periods[-1][2] <= 30 * MINUTE_MS
        ):
            _, start_ms, _, n_events = periods.pop()
            periods.append((player, start_ms, event_ms, n_events + 1))
        else:
            periods.append((player, event_ms, event_ms, 1))
    return periods


def brute_force_bursts(events: list[brute_force.Event]) -> list[tuple]:
    ops_by_window = defaultdict(list)
    for event in events:
        for offset in range(5):
            ops_by_window[
                event.player, (event.ms // MINUTE_MS - offset) * MINUTE_MS
            ].append(event.op)
    return [
        (*key, len(ops), len(set(ops)))
        for key, ops in ops_by_window.items()
        if len(ops) >= 20
    ]


def test_ingests_each_line_exactly_once(replay, catalog, events, world_dir):
    rejected_rows = connect(world_dir).sql(logs_sql.LOG_REJECT_QUARANTINE).fetchall()
    expected = [(event.line_id, "event", *event[2:]) for event in events]
    expected += [
        (line_id, reason, None, None, None, None)
        for line_id, _, reason, _ in rejected_rows
    ]
    job = replay(LogIngest, catalog)
    assert_rows(job.read(), expected)
    assert_rows(job.events(), events)
    assert_rows(
        job.quarantine().select("line_id", "server", "reason", "line"), rejected_rows
    )


def test_resume_without_checkpoint_raises(spark, catalog, tmp_path):
    stream_df = stream_table(spark, str(tmp_path), "game_log")
    job = sessions.SessionTotals(spark, str(tmp_path / "out"), catalog)
    feed_batches(spark, job, [["2016-03-01 10:00:00"]])
    with pytest.raises(MissingCheckpointError):
        job.run(stream_df)


def test_deduplicates_resent_lines(replay, world):
    line_ids_by_key = defaultdict(set)
    for line_id, server, _, text in world["game_log"]:
        if text is not None:
            line_ids_by_key[server, text].add(line_id)
    rows = replay(ResendFilter, crash_after=0).read().collect()
    assert sorted(row[:2] for row in rows) == sorted(line_ids_by_key)
    assert all(row.line_id in line_ids_by_key[row[:2]] for row in rows)


def test_session_totals_match_full_recompute(replay, catalog, world):
    expected = []
    for key, session in brute_force.sessions(world["game_log"]).items():
        timestamps = [event.ms for event in session]
        expected.append(
            (
                *key,
                *brute_force.compute_session_totals(session),
                min(timestamps),
                max(timestamps),
            )
        )
    assert_rows(replay(sessions.SessionTotals, catalog, crash_after=0).read(), expected)


def test_features_update_from_lines_and_reports(replay, catalog, world):
    job = replay(sessions.LabelledFeatures, catalog, crash_after=1, with_reports=True)
    assert_rows(job.read(), brute_force.labelled_rates(world))


def test_resume_with_mismatched_feature_slots_raises(spark, data, tmp_path):
    sessions.LabelledFeatures(spark, str(tmp_path), data.catalog)
    with pytest.raises(SlotMismatchError):
        sessions.LabelledFeatures(
            spark, str(tmp_path), load_catalog(data.table("op_lookup_next"))
        )


def test_counts_distinct_players_per_hour_and_op(replay, catalog, events):
    players_by_hour_op = defaultdict(list)
    for event in events:
        players_by_hour_op[event.ms - event.ms % (60 * MINUTE_MS), event.op].append(
            event.player
        )
    expected = [
        (*key, len(players), len(set(players)))
        for key, players in players_by_hour_op.items()
    ]
    assert_rows(replay(HourlyOpCounts, catalog, crash_after=1).read(), expected)


def test_bursts_aggregate_across_batches(replay, catalog, events):
    assert brute_force_bursts(events)
    assert_rows(
        replay(BurstAlerts, catalog, crash_after=1).read(), brute_force_bursts(events)
    )


def test_burst_spanning_midnight_is_preserved_when_one_date_is_updated(
    spark, catalog, tmp_path
):
    job = BurstAlerts(spark, str(tmp_path), catalog)
    batches = [
        ["2016-03-02 00:01:00"] * 12,
        ["2016-03-01 23:58:00"] * 25,
        [],
        ["2016-03-01 23:10:00"],
    ]
    expected = brute_force_bursts(feed_batches(spark, job, batches))
    assert {row[2] for row in expected} == {25, 37}
    assert_rows(job.read(), expected)


def test_activity_periods_match_full_recompute(replay, catalog, events):
    assert_rows(
        replay(ActivitySpells, catalog, crash_after=0).read(),
        brute_force_activity_periods(events),
    )


def test_late_event_merges_two_multi_day_activity_periods(spark, catalog, tmp_path):
    timestamps = [
        f"2016-03-0{day} {hour:02d}:{minute}:00"
        for day in range(1, 7)
        for hour in range(24)
        for minute in ("00", "30")
    ]
    job = ActivitySpells(spark, str(tmp_path), catalog)
    batches = [
        timestamps[:120] + timestamps[121:],
        [],
        [timestamps[120]],
        ["2016-02-29 23:29:59", timestamps[5]],
    ]
    expected = brute_force_activity_periods(feed_batches(spark, job, batches))
    assert [row[3] for row in expected] == [1, len(timestamps) + 1]
    assert_rows(job.read(), expected)


def test_streaming_predictions_use_saved_model(replay, data, world, tmp_path):
    examples_df = libsvm.to_dense_examples(
        libsvm.parse_lines(data.table("saved_features"))
    )
    model_dir = str(tmp_path / "model")
    assert sessions.fit_and_save_bayes_model(examples_df, libsvm.SAVED_WIDTH, model_dir)

    _, train_labels, train_rates = map(
        np.array, zip(*examples_df.collect(), strict=True)
    )
    usable_sessions = brute_force.labelled_rates(world)
    padded_rates = [
        row[3] + [0] * (libsvm.SAVED_WIDTH - len(OPS)) for row in usable_sessions
    ]
    log_likelihoods = brute_force.bayes_joint_log_likelihood(
        brute_force.normalize_vectors(train_rates),
        train_labels,
        brute_force.normalize_vectors(padded_rates),
    )
    expected = [
        (
            *row[:2],
            float(1 / (1 + np.exp(ordinary_ll - plugin_ll))),
            float(ordinary_ll > plugin_ll),
        )
        for row, (plugin_ll, ordinary_ll) in zip(
            usable_sessions, log_likelihoods, strict=True
        )
    ]
    job = replay(sessions.SessionScoring, data.catalog, model_dir, crash_after=1)
    assert_rows(job.read(), expected)


def test_final_online_model_matches_batch_fit(replay, catalog, world):
    job = replay(OnlineModel, catalog, crash_after=2, with_reports=True)

    usable_sessions = brute_force.labelled_rates(world)
    train_sessions = [row for row in usable_sessions if row[1] != UNLISTED_DATE]
    x = brute_force.normalize_vectors([row[3] for row in train_sessions])
    labels = np.array([int(row[2]) for row in train_sessions])
    means = np.array([x[labels == label].mean(axis=0) for label in (0, 1)])
    covariance = np.cov((x - means[labels]).T, bias=True) + 1e-3 * np.eye(len(OPS))
    model = job.model()
    assert model.n_learned == len(train_sessions)
    assert model.weights == pytest.approx(
        np.linalg.solve(covariance, means[1] - means[0])
    )

    assert_rows(
        job.read().select("player", "d", "label"), [row[:3] for row in usable_sessions]
    )
    scored_df = job.read().dropna(subset="score")
    scores, labels, n_learned = np.array(
        scored_df["score", "label", "n_learned"].collect()
    ).T
    assert brute_force.auc(scores, labels) > 0.8 and n_learned.max() < model.n_learned


def test_flags_scores_for_sessions_already_seen_in_training(spark, catalog, tmp_path):
    def build_session_rows(player: str, action: str = ACTIONS[4]) -> list[tuple]:
        hourly_ops = enumerate([LOGIN, action, LOGOUT], start=10)
        return [
            (line(f"2016-03-01 {hour}:00:00", op, player), None)
            for hour, op in hourly_ops
        ]

    def build_report_row(player: str) -> tuple:
        return None, {"player": player, "d": "2016-03-01"}

    batches = [
        [
            *build_session_rows("bot", ACTIONS[0]),
            *build_session_rows("a"),
            *build_session_rows("b"),
            build_report_row("bot"),
        ],
        [
            *build_session_rows("new", ACTIONS[0]),
            *build_session_rows("a"),
            build_report_row("b"),
        ],
    ]
    job = OnlineModel(spark, str(tmp_path), catalog)
    for batch_id, rows in enumerate(batches):
        job.apply(create_local_df(spark, rows, LINES_AND_REPORTS_SCHEMA), batch_id)
    assert_rows(
        job.read().select(
            "player", "label", "prediction", "batch", "n_learned", "seen_before"
        ),
        [
            ("bot", 0.0, None, 0, 0, False),
            ("b", 0.0, None, 0, 0, False),
            ("a", 1.0, 1.0, 1, 3, True),
            ("new", 1.0, 0.0, 1, 3, False),
        ],
    )
