"""Tests for parsing logs into events. All lines are synthetic; many are deliberately malformed."""

import random
from datetime import datetime, timezone

import pytest

from cheatsift.conventions import LogFormat
from cheatsift.operators.catalog import load_catalog
from cheatsift.operators.parsing import (
    parse_line_fields,
    classify_lines,
    parse_events,
    parse_events_for_ops,
)
from cheatsift.operators.sessions import sessionize
from cheatsift.runtime import create_local_df
from tests import brute_force
from tests.compare import assert_rows
from tests.made_up import LOGIN, LOGOUT, make_log_df

STAMP = "2016-03-01 10:00:00"

# Each case is (line, op, player, outcome). For the login op, the player ID is in field 1.
CASES = [
    (f"{STAMP} LOGIN|[5300030],u1,x", LOGIN, "u1", "event"),
    (f"{STAMP}.250 PLAYER|[5300030],\t u1 \x00,x", LOGIN, "u1", "event"),
    (f"{STAMP} PLAYER|[5300030],\xa0u1", LOGIN, "\xa0u1", "event"),
    (f"{STAMP} PLAYER|[5300030],u1,[tag],u9", LOGIN, "u9", "event"),
    (f"{STAMP} PLAYER|[5300030],u1,[tag]]", LOGIN, "u1", "event"),
    (f"{STAMP} PLAYER|[5300030],,x", LOGIN, "", "event"),
    (f"{STAMP} PLAYER|[5300030], ", LOGIN, "", "event"),
    (f"{STAMP} PLAYER|[5300030],u1 ],u2", LOGIN, "u1", "event"),
    (f"{STAMP} a|b\nPLAYER|[5300030],u1", LOGIN, "u1", "event"),
    (f"{STAMP} LOGIN|[53000301] PLAYER|[5300040],u2,u3", LOGIN, "u2", "event"),
    (
        f"{STAMP} {'|x' * 50_000} LOGIN|[5300030],u1{',x' * 50_000}",
        LOGIN,
        "u1",
        "event",
    ),
    (None, None, None, "empty"),
    ("", None, None, "empty"),
    (" ", None, None, "no_stamp"),
    ("2015-03-01 10:00:00 LOGIN|[5300030],u1", LOGIN, "u1", "no_stamp"),
    (f" {STAMP} LOGIN|[5300030],u1", LOGIN, "u1", "no_stamp"),
    ("2016-03-01 １0:00:00 LOGIN|[5300030],u1", LOGIN, "u1", "no_stamp"),
    (f"{STAMP} login|[5300030],u1", None, None, "no_op"),
    (f"{STAMP} LOGIN|[530003],u1", None, None, "no_op"),
    (f"{STAMP} LOGIN|[7777777],u1 LOGIN|[5300030],u1", "7777777", None, "untracked_op"),
    (f"{STAMP} PLAYER|[53000301],u1", LOGIN, None, "no_arguments"),
    (f"{STAMP} PLAYER|[5300030]", LOGIN, None, "too_few_fields"),
    (f"{STAMP} LOGIN|[5300030],,,", LOGIN, None, "too_few_fields"),
]


def generate_fuzzed_lines(n: int) -> list[str]:
    rng = random.Random(1)
    prefixes = [
        STAMP,
        STAMP,
        STAMP,
        "2016-13-45 25:61:61",
        STAMP[:-1],
        "2017" + STAMP[4:],
        "",
    ]
    markers = [
        "PLAYER|[5300040]",
        "LOGIN|[5300030]",
        "LOGIN|[5300030",
        "PLAYER|[7777777]",
        "|[",
    ]
    tokens = [*markers, *",,,,,,]] \t\n\r\x85 |[1", "u1", "u2", "玩"]
    return [
        "".join([rng.choice(prefixes), *rng.choices(tokens, k=rng.randint(0, 12))])
        for _ in range(n)
    ]


def test_parses_fields_and_classifies_each_line(spark, catalog):
    log = make_log_df(spark, [case[0] for case in CASES])
    outcomes = classify_lines(log, catalog).select("line_id", "outcome")
    actual = parse_line_fields(log, catalog).join(outcomes, "line_id")
    expected = [(n, *case[1:]) for n, case in enumerate(CASES)]
    assert_rows(actual.select("line_id", "op", "player", "outcome"), expected)


def test_parser_matches_reference_on_fuzzed_lines(spark, catalog):
    lines = generate_fuzzed_lines(20_000)
    log = make_log_df(spark, lines)
    expected_fields = [
        (n, *brute_force.line_fields(line)) for n, line in enumerate(lines)
    ]
    assert_rows(
        parse_line_fields(log, catalog).select("line_id", "op", "stamp", "player"),
        expected_fields,
    )

    expected_events = brute_force.events(
        (n, None, None, line) for n, line in enumerate(lines)
    )
    assert len(expected_events) > 500
    parsed_events = parse_events(log, catalog).select(
        "line_id", "player", "d", "op", "ms"
    )
    assert_rows(
        parsed_events, [(event.line_id, *event[2:]) for event in expected_events]
    )
    classified_events = classify_lines(log, catalog).where(
        "outcome = 'event' OR ms IS NOT NULL"
    )
    assert_rows(
        classified_events.select(parsed_events.columns), parsed_events.collect()
    )
    logins = parse_events_for_ops(log, catalog, [LOGIN]).select("line_id")
    assert_rows(
        logins, [(event.line_id,) for event in expected_events if event.op == LOGIN]
    )


def test_out_of_range_timestamps_roll_over_but_keep_raw_date(spark, catalog):
    expected_times = {
        "2016-02-30 10:00:00": (2016, 3, 1, 10),
        "2016-13-01 00:00:00": (2017, 1, 1),
        "2016-00-00 00:00:00": (2015, 11, 30),
        "2016-03-13 24:00:60": (2016, 3, 14, 0, 1),
    }
    log = make_log_df(
        spark, [f"{timestamp} LOGIN|[{LOGIN}],u1" for timestamp in expected_times]
    )
    expected = [
        (timestamp[:10], int(datetime(*parts, tzinfo=timezone.utc).timestamp()) * 1000)
        for timestamp, parts in expected_times.items()
    ]
    assert_rows(parse_events(log, catalog).select("d", "ms"), expected)


def test_supports_custom_year_and_login_logout_ops(spark):
    log_format = LogFormat(2024, login_op="0000001", logout_op="0000002")
    rows = [(1, "0000001", 1), (2, "0000002", 1)]
    lookup = create_local_df(spark, rows, "line_no bigint, op string, player_idx int")
    lines = [
        "2024-02-29 08:00:00 LOGIN|[0000001],u1",
        "2024-02-29 09:30:00 LOGIN|[0000002],u1",
        f"{STAMP} LOGIN|[0000001],u1",
    ]
    events = parse_events(make_log_df(spark, lines), load_catalog(lookup, log_format))
    assert_rows(sessionize(events).select("d", "duration_h"), [("2024-02-29", 1.5)])


@pytest.mark.parametrize(
    "settings", [{"year": 16}, {"login_op": "1' OR"}, {"login_op": LOGOUT}]
)
def test_rejects_invalid_log_format(settings):
    with pytest.raises(ValueError):
        LogFormat(**settings)
