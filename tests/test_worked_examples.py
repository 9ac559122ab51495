"""Query tests on small synthetic tables, with hand-computed results for ties, nulls and boundaries."""

import math
from datetime import datetime, timedelta

import pytest

from cheatsift.plans import (
    behaviour,
    cases,
    features,
    logs,
    past_runs,
    rates,
    sessions,
    training,
)
from tests import brute_force
from tests.compare import assert_rows
from tests.made_up import LOGIN, LOGOUT, line, write_tables

DIG = "5300040"
TRADE = "5300041"
UNUSED = "5399999"
LOOKUP = [(1, LOGIN, 1), (2, LOGOUT, 1), (3, DIG, 2), (4, UNUSED, 2)]
DAY_1 = "2016-03-01"
DAY_2 = "2016-03-02"
DAY_3 = "2016-03-03"
MIDNIGHT = datetime(2016, 3, 1)
MIDNIGHT_MS = 1_456_790_400_000
HOUR_MS = 3_600_000


def at(hours: float, op: str, player: str) -> str:
    """Build a log line timestamped ``hours`` after the start of the first day."""
    return line(MIDNIGHT + timedelta(seconds=round(hours * 3600)), op, player)


def build_session_lines(
    player: str, duration_hours: float, n_digs: int = 0, start: float = 1
) -> list[str]:
    dig_lines = [at(start, DIG, player)] * n_digs
    return [
        at(start, LOGIN, player),
        *dig_lines,
        at(start + duration_hours, LOGOUT, player),
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on log lines, (date, player) plugin list entries and any other input tables."""

    def run_query(query, lines=(), listed_sessions=(), **table_overrides):
        log_rows = [
            (line_id, "realm1", MIDNIGHT, text) for line_id, text in enumerate(lines)
        ]
        plugin_rows = [(*session_key, MIDNIGHT) for session_key in listed_sessions]
        tables = {
            "game_log": log_rows,
            "op_lookup": LOOKUP,
            "plugin_list": plugin_rows,
        } | table_overrides
        return query(spark, write_tables(tmp_path, tables))

    return run_query


def answer(
    model: str,
    player: str,
    value: float | None,
    label: float | None,
    run_id: str = "r1",
):
    return run_id, model, player, DAY_1, value, label


def test_leaderboard_ranks_ties_equally_and_compares_with_previous_run(run):
    scores = [answer("svm", "a", 0.0, 0.0), answer("logistic", "a", 0.5, 0.0)] * 2
    scores += [answer("svm", "b", math.nan, 1.0), answer("svm", "a", 2.0, 1.0, "r3")]
    predictions = [answer("tree", "a", 1.0, 0.0), answer("tree", "b", 1.0, None)]
    predictions += [answer("svm", "c", 1.0, 0.0)]
    assert_rows(
        run(
            past_runs.model_leaderboard,
            past_scores=scores,
            past_predictions=predictions,
        ),
        [
            ("r1", "svm", 1, 1.0, 1.0, 1, None),
            ("r1", "logistic", 1, 1.0, 1.0, 1, None),
            ("r1", "tree", 1, 0.0, 0.0, 3, None),
            ("r3", "svm", 1, 1.0, None, 1, 1.0),
        ],
    )


def test_tied_ensemble_vote_does_not_flag_player(run):
    scores = [answer("svm", "tie", 0.0, None), answer("svm", "most", -1.0, 1.0)] * 2
    scores += [
        answer("logistic", "none", 0.51, 0.0),
        answer("other", "none", -9.0, 0.0),
    ]
    predictions = [answer("tree", player, 1.0, 1.0) for player in ("tie", "most")]
    predictions += [
        answer("bayes", "most", 0.0, 1.0),
        answer("bayes", "no vote", 0.5, 1.0),
    ]
    assert_rows(
        run(
            past_runs.ensemble_vote_verdicts,
            past_scores=scores,
            past_predictions=predictions,
        ),
        [
            ("r1", "tie", DAY_1, 2, ["svm"], 1.0),
            ("r1", "most", DAY_1, 3, ["bayes", "svm"], 0.0),
            ("r1", "none", DAY_1, 1, [], 1.0),
        ],
    )


def test_models_are_compared_on_shared_sessions_only(run):
    predictions = [answer("bayes", player, 1.0, 1.0) for player in "abcx"] * 2
    predictions += [
        answer("tree", player, float(player == "a"), 1.0) for player in "abcy"
    ]
    predictions += [answer("forest", "y", 0.0, 1.0), answer("forest", "a", None, 1.0)]
    assert_rows(
        run(past_runs.model_disagreement, past_predictions=predictions),
        [
            ("r1", "bayes", "tree", 3, 1, 2, 0, 0, 2.0),
            ("r1", "forest", "tree", 1, 0, 0, 0, 1, None),
        ],
    )


def test_top_suspects_use_latest_run_and_break_ties_by_player(run):
    scores = [
        answer("svm", "caught", -9.0, 1.0),
        answer("svm", "caught", -9.0, 0.0, "r2"),
    ]
    scores += [answer("svm", "z", -5.0, None), answer("svm", "z", math.inf, 1.0, "r2")]
    scores += [answer("svm", f"u{n:02d}", 1.0, 1.0) for n in range(25)] * 2
    expected = [("svm", DAY_1, n + 2, f"u{n:02d}", "r1", 1.0) for n in range(19)]
    expected.append(("svm", DAY_1, 1, "z", "r1", -5.0))
    assert_rows(run(past_runs.daily_top_suspects, past_scores=scores), expected)


def test_follow_up_excludes_plugin_users_known_at_run_time(run):
    run_id = "20160301000000"
    one_second = timedelta(seconds=1)
    tree_results = [("hit", 0.0, None), ("false", 0.0, 1.0), ("missed", 1.0, 1.0)]
    tree_results += [
        ("fine", 1.0, 1.0),
        ("good", 1.0, 1.0),
        ("known", 0.0, 1.0),
        ("shown", 0.0, 0.0),
    ]
    predictions = [answer("tree", *result, run_id) for result in tree_results]
    predictions += [(run_id, "tree", "hit", DAY_2, 1.0, 1.0)]
    predictions += [answer("bayes", "hit", 1.0, 1.0, run_id)]
    plugin_rows = [
        (None, player, MIDNIGHT + one_second)
        for player in ("hit", "hit", "missed", "known")
    ]
    plugin_rows.append((DAY_3, "known", MIDNIGHT + one_second / 2))
    assert_rows(
        run(
            past_runs.accusation_follow_up,
            past_predictions=predictions,
            plugin_list=plugin_rows,
        ),
        [(run_id, "tree", 2, 1, 3, 1, 1.25), (run_id, "bayes", 0, 0, 1, 1, None)],
    )


def test_calibration_assigns_score_of_one_to_last_bin(run):
    score_label_pairs = [
        (0.0, 0.0),
        (0.1, 1.0),
        (0.9, 0.0),
        (1.0, 1.0),
        (1.5, 1.0),
        (0.5, None),
    ]
    scores = [
        answer("logistic", f"u{n}", *pair) for n, pair in enumerate(score_label_pairs)
    ] * 2
    assert_rows(
        run(
            past_runs.score_calibration,
            past_scores=[*scores, answer("svm", "a", 0.5, 1.0)],
        ),
        [
            ("r1", 0, 1, 0.0, 0.0, 0.0),
            ("r1", 1, 1, 0.1, 1.0, 0.81),
            ("r1", 9, 2, 0.95, 0.5, 0.405),
        ],
    )


def test_plugin_metric_is_null_when_denominator_is_zero(run):
    predictions = [answer("tree", "a", 0.0, 0.0), answer("tree", "b", 1.0, 0.0)] * 2
    predictions += [answer("bayes", "a", 1.0, 1.0), answer("bayes", "b", math.nan, 0.0)]
    assert_rows(
        run(past_runs.plugin_class_metrics_by_date, past_predictions=predictions),
        [
            ("r1", "tree", DAY_1, 1, 0, 1, 0, 1.0, 0.5, None),
            ("r1", "bayes", DAY_1, 0, 0, 0, 1, None, None, 0.0),
        ],
    )


ALL_SESSION_STATUS_LINES = [
    *build_session_lines("ok", 2),
    *build_session_lines("zero", 0),
    *build_session_lines("minus", -1),
    at(25, LOGIN, "open"),
]


def test_session_funnel_counts_each_stage(run):
    listed_sessions = [(DAY_1, "ok"), (DAY_1, "zero"), (DAY_2, None), (DAY_3, "ok")]
    assert_rows(
        run(sessions.session_funnel_by_date, ALL_SESSION_STATUS_LINES, listed_sessions),
        [(DAY_1, 6, 3, 3, 1, 1, 1, 1, True), (DAY_2, 1, 1, 0, 0, 0, 0, 0, False)],
    )


def test_every_listed_session_has_an_outcome(run):
    listed_sessions = [
        (DAY_1, player) for player in ("ok", "ok", "zero", "open", "OK", None)
    ]
    assert_rows(
        run(
            cases.plugin_list_outcomes,
            ALL_SESSION_STATUS_LINES,
            [*listed_sessions, (DAY_2, "open")],
        ),
        [
            ("ok", DAY_1, 2, "usable", 2),
            ("zero", DAY_1, 1, "not_positive", 2),
            ("open", DAY_2, 1, "unbalanced", 1),
            ("open", DAY_1, 1, "other_dates_only", 0),
            ("OK", DAY_1, 1, "unknown_player", 0),
        ],
    )


def test_streak_spans_leap_day(run):
    dates = [
        "2016-02-26",
        "2016-02-28",
        "2016-02-29",
        DAY_1,
        DAY_1,
        "2016-02-30",
        "2016/03/02",
    ]
    listed_sessions = [(date, "a") for date in dates] + [(DAY_3, "absent")]
    assert_rows(
        run(
            cases.repeat_offender_history,
            [at(1, DIG, "a"), at(25, DIG, "a")],
            listed_sessions,
        ),
        [("a", 4, "2016-02-26", DAY_1, 3, 2, 1), ("absent", 1, DAY_3, DAY_3, 1, 0, 0)],
    )


def test_session_is_attributed_to_server_of_first_event(run):
    lines = [
        *build_session_lines("a", 1, n_digs=1),
        *build_session_lines("a", 3, start=25),
    ]
    log_rows = [
        (line_id, "second" if line_id else "first", MIDNIGHT, text)
        for line_id, text in enumerate(lines)
    ]
    assert_rows(
        run(
            cases.plugin_prevalence_rollup,
            listed_sessions=[(DAY_1, "a")],
            game_log=log_rows,
        ),
        [
            ("server_date", "first", DAY_1, 1, 1, 1, 1, 1.0),
            ("server_date", "second", DAY_2, 1, 0, 1, 0, 0.0),
            ("server", "first", "ALL", 1, 1, 1, 1, 1.0),
            ("server", "second", "ALL", 1, 0, 1, 0, 0.0),
            ("date", "ALL", DAY_1, 1, 1, 1, 1, 1.0),
            ("date", "ALL", DAY_2, 1, 0, 1, 0, 0.0),
            ("total", "ALL", "ALL", 2, 1, 1, 1, 0.25),
        ],
    )


def test_login_sorts_before_logout_with_same_timestamp(run):
    hourly_ops = [(1, LOGOUT), (2, LOGIN), (3, LOGOUT), (3, LOGIN)]
    hour_1_ms, hour_2_ms, hour_3_ms = (
        MIDNIGHT_MS + hour * HOUR_MS for hour in (1, 2, 3)
    )
    assert_rows(
        run(
            sessions.login_logout_stints, [at(hour, op, "a") for hour, op in hourly_ops]
        ),
        [
            (0, "a", "no_login", None, hour_1_ms, None),
            (1, "a", "no_logout", hour_2_ms, None, None),
            (3, "a", "closed", hour_3_ms, hour_3_ms, 0.0),
        ],
    )


def test_login_interval_ending_at_midnight_excludes_next_day(run):
    assert_rows(
        run(sessions.overnight_online_hours, build_session_lines("a", 26, start=22)),
        [("a", DAY_1, 2.0, 0.0, "unbalanced"), ("a", DAY_2, 24.0, 24.0, None)],
    )


EDGE_CASE_OP_LINES = [
    at(1, LOGIN, "a"),
    at(2, TRADE, "a"),
    f"PLAYER|[{TRADE}],a",
    f"PLAYER|[{DIG}],m1,b",
]


def test_coverage_counts_lines_that_produce_no_event(run):
    login_time = f"{DAY_1} 01:00:00"
    trade_time = f"{DAY_1} 02:00:00"
    assert_rows(
        run(logs.op_coverage_report, EDGE_CASE_OP_LINES),
        [
            (LOGIN, True, 1, 1, 1, login_time, login_time),
            (TRADE, False, 2, 0, 0, trade_time, trade_time),
            (DIG, True, 1, 0, 0, None, None),
            (LOGOUT, True, 0, 0, 0, None, None),
            (UNUSED, True, 0, 0, 0, None, None),
        ],
    )


def test_player_index_discovery_breaks_ties_by_lowest_index(run):
    expected = [(LOGIN, 1, 1, 1, 1), (TRADE, 2, 1, 1, None), (DIG, 1, None, 0, 2)]
    assert_rows(run(logs.player_index_discovery, EDGE_CASE_OP_LINES), expected)


def test_duplicate_lines_are_detected_per_server(run):
    lines = [
        *build_session_lines("a", 2),
        *build_session_lines("b", 2),
        at(1, LOGIN, "a"),
        at(1, LOGIN, "b"),
    ]
    log_rows = [
        (line_id, "other" if line_id == 5 else "realm1", MIDNIGHT, text)
        for line_id, text in enumerate(lines)
    ]
    expected = [("a", DAY_1, 3, "unbalanced", None, 2, "usable", 2.0)]
    assert_rows(run(logs.resent_line_impact, game_log=log_rows), expected)


def test_lag_of_exactly_two_hours_is_not_late(run):
    arrival_times = (
        MIDNIGHT + timedelta(seconds=lag) for lag in (-5, 10, 7200.9, 7201)
    )
    log_rows = [
        (line_id, "realm1", time, at(0, DIG, "a"))
        for line_id, time in enumerate(arrival_times)
    ]
    assert_rows(
        run(logs.log_delivery_lag, game_log=log_rows),
        [("realm1", DAY_1, 4, 1, 10, 7201, 7201)],
    )


# Digs per hour: 4/3 for the plugin user, and 4/3 and 0 for the others.
DIG_SESSION_LINES = [
    *build_session_lines("bot", 1.5, 2),
    *build_session_lines("a", 3, 4),
    *build_session_lines("b", 3),
]
BOT_PLAYER_DAYS = [(DAY_1, "bot")]


def test_class_profiles_include_zero_rate_sessions(run):
    assert_rows(
        run(rates.op_rate_class_profile, DIG_SESSION_LINES, BOT_PLAYER_DAYS).where(
            f"op >= '{DIG}'"
        ),
        [
            (DIG, 0.0, 1, 1, 4 / 3, 0.0, 4 / 3, 4 / 3),
            (DIG, 1.0, 2, 1, 2 / 3, 2 / 3, 2 / 3, 4 / 3),
            (UNUSED, 0.0, 1, 0, 0.0, 0.0, 0.0, 0.0),
            (UNUSED, 1.0, 2, 0, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_rate_auc_treats_equivalent_fractions_as_ties(run):
    auc_by_op = {LOGIN: 1.0, LOGOUT: 1.0, DIG: 0.75, UNUSED: 0.5}
    expected = [(op, 1, 2, auc) for op, auc in auc_by_op.items()]
    assert_rows(
        run(rates.op_rate_separation, DIG_SESSION_LINES, BOT_PLAYER_DAYS), expected
    )
    assert_rows(
        run(rates.op_rate_separation, DIG_SESSION_LINES),
        [(op, 0, 3, None) for op in auc_by_op],
    )


def test_correlation_is_null_for_constant_rate(run):
    expected = [(LOGIN, LOGOUT, 3, 1.0), (LOGIN, DIG, 2, 0.5), (LOGOUT, DIG, 2, 0.5)]
    expected += [(op, UNUSED, 0, None) for op in (LOGIN, LOGOUT, DIG)]
    assert_rows(run(rates.op_rate_correlation, DIG_SESSION_LINES), expected)


def test_drift_compares_rates_to_six_decimals(run):
    saved_rows = list(
        enumerate(["1 3:1.3333331", "0 3:1.3333332", "1 3:5", "1", "1 3:"])
    )
    assert_rows(
        run(rates.feature_drift, DIG_SESSION_LINES, saved_features=saved_rows).where(
            f"op >= '{DIG}'"
        ),
        [(DIG, 4, 3, 7.6666663 / 4, 8 / 9, 0.25), (UNUSED, 4, 3, 0.0, 0.0, 0.0)],
    )


def test_outlier_must_strictly_exceed_three_thresholds(run):
    outliers_df = run(
        rates.rate_outlier_sessions,
        [*DIG_SESSION_LINES, *build_session_lines("x", 1, 2)],
        [*BOT_PLAYER_DAYS, (DAY_1, "x")],
    )
    assert_rows(outliers_df, [("x", DAY_1, 0.0, 3, [LOGIN, LOGOUT, DIG])])


def test_behaviour_shift_skips_unusable_sessions(run):
    lines = [
        *build_session_lines("a", 1),
        at(25, DIG, "a"),
        *build_session_lines("a", 5, 4, start=49),
        *build_session_lines("once", 1),
    ]
    shifts_df = run(behaviour.player_behaviour_shift, lines, [(DAY_3, "a")])
    assert_rows(shifts_df, [("a", DAY_3, DAY_1, 0.0, 1.0, 1 / 3)])


def test_modal_gap_breaks_ties_by_smallest_value(run):
    dig_lines = [at(1 + seconds / 3600, DIG, "a") for seconds in (0, 30, 40)]
    lines = [
        *build_session_lines("a", 1),
        *dig_lines,
        *build_session_lines("at once", 1, 3),
        *build_session_lines("one gap", 1, 2),
    ]
    assert_rows(
        run(behaviour.action_timing_regularity, lines),
        [
            ("a", DAY_1, 1.0, 2, 20.0, 0.5, 10, 0.5),
            ("at once", DAY_1, 1.0, 2, 0.0, None, 0, 1.0),
        ],
    )


def test_bayes_smoothing_includes_unused_ops(run):
    names = (f"u{n}" for n in range(99))
    bot, player_a, player_b, *_ = (
        name for name in names if brute_force.bucket(f"{name}|{DAY_1}|22", 100) < 70
    )
    lines = [
        text
        for player in (bot, player_a, player_b)
        for text in build_session_lines(player, 1)
    ]
    expected = []
    for label, n, prior in ((0.0, 1, 2 / 5), (1.0, 2, 3 / 5)):
        for op, feature_sum in {
            LOGIN: n / 2**0.5,
            LOGOUT: n / 2**0.5,
            DIG: 0,
            UNUSED: 0,
        }.items():
            likelihood = (feature_sum + 1) / (n * 2**0.5 + 4)
            expected.append((label, op, n, math.log(prior), math.log(likelihood)))
    assert_rows(run(training.bayes_parameters, lines, [(DAY_1, bot)]), expected)


def test_backtest_skips_unlisted_dates_and_predicts_plugin_on_tie(run):
    lines = [
        text
        for day in range(3)
        for player in "ab"
        for text in build_session_lines(player, 1, 0, 24 * day)
    ]
    backtest_df = run(
        training.bayes_daily_backtest, lines, [(DAY_1, "a"), (DAY_3, "a")]
    )
    assert_rows(backtest_df, [(DAY_3, 2, 2, 1, 1, 0, 0.5)])


def test_backfill_treats_slot_shift_alone_as_unchanged(run):
    def build_two_player_line(
        hour: int, op: str, old_player: str, new_player: str
    ) -> str:
        return at(hour, op, f"{old_player},{new_player}")

    player_pairs = [("same", "same"), ("trader", "trader"), ("lost", "found")]
    lines = [
        build_two_player_line(hour, op, *pair)
        for pair in player_pairs
        for hour, op in ((1, LOGIN), (2, LOGOUT))
    ]
    revised_lookup = [(1, "0000001", 1), (2, LOGIN, 2), (3, LOGOUT, 2), (4, TRADE, 2)]
    lines.append(at(1, TRADE, "trader"))
    assert_rows(
        run(
            features.catalog_change_backfill,
            lines,
            [(DAY_1, "lost")],
            op_lookup_next=revised_lookup,
        ),
        [
            ("same", DAY_1, "same", 1.0, [0.0, 1.0, 1.0, 0.0]),
            ("trader", DAY_1, "recounted", 1.0, [0.0, 1.0, 1.0, 1.0]),
            ("found", DAY_1, "added", 1.0, [0.0, 1.0, 1.0, 0.0]),
            ("lost", DAY_1, "removed", 0.0, None),
        ],
    )
