"""Tests for sessionization, rate features, labelling and the train/test split."""

import math

import pytest
from pyspark.sql import functions as F

from cheatsift.functions import vectors
from cheatsift.operators import features
from cheatsift.operators import sessions as sessions_module
from cheatsift.operators.labels import with_label
from cheatsift.operators.parsing import parse_events
from cheatsift.operators.sessions import SESSION_COLUMNS, sessionize
from cheatsift.runtime import create_local_df
from tests import brute_force
from tests.compare import assert_rows
from tests.made_up import LOGIN, LOGOUT, OPS, line, make_log_df

DAY, NEXT_DAY = "2016-03-01", "2016-03-02"
LINES = [
    line(f"{DAY} 10:00:00", LOGIN, "u1"),
    *[line(f"{DAY} 11:00:00", "5300040", "u1")] * 3,
    line(f"{DAY} 12:30:00", LOGOUT, "u1"),
    line(f"{DAY} 23:50:00", LOGIN, "overnight"),
    line(f"{NEXT_DAY} 00:10:00", LOGOUT, "overnight"),
    line(f"{DAY} 01:00:00", LOGOUT, "backwards"),
    line(f"{DAY} 23:00:00", LOGIN, "backwards"),
    line(f"{DAY} 12:00:00", "5300041", "ghost"),
    *(line(f"{DAY} {hour}:00:00", LOGIN, "shared") for hour in ("01", "02")),
    *(line(f"{DAY} {hour}:00:00", LOGOUT, "shared") for hour in ("21", "22")),
]


@pytest.fixture
def events(spark, catalog):
    return parse_events(make_log_df(spark, LINES), catalog)


def in_slots(values_by_op: dict[str, float]) -> list[float]:
    return [values_by_op.get(op, 0.0) for op in OPS]


def test_sessionize_splits_at_midnight_without_pairing_events(events):
    expected = [
        ("u1", DAY, 5, 1, 1, 2.5, "usable"),
        ("overnight", DAY, 1, 1, 0, None, "unbalanced"),
        ("overnight", NEXT_DAY, 1, 0, 1, None, "unbalanced"),
        ("backwards", DAY, 2, 1, 1, -22.0, "not_positive"),
        ("ghost", DAY, 1, 0, 0, 0.0, "not_positive"),
        ("shared", DAY, 4, 2, 2, 40.0, "usable"),
    ]
    assert_rows(sessionize(events).select(SESSION_COLUMNS), expected)


def test_builds_rates_unit_vectors_and_labels(spark, events, catalog):
    entries = [
        (DAY, "u1"),
        (DAY, "u1"),
        (NEXT_DAY, "shared"),
        (DAY, "SHARED"),
        (DAY, None),
    ]
    plugin_list = create_local_df(spark, entries, "d string, player string")
    sessions = features.build_labelled_sessions(events, catalog, plugin_list)
    rates = [
        ("u1", DAY, 0.0, in_slots({LOGIN: 0.4, LOGOUT: 0.4, "5300040": 1.2})),
        ("shared", DAY, 1.0, in_slots({LOGIN: 0.05, LOGOUT: 0.05})),
    ]
    assert_rows(features.build_rate_features(sessions), rates)
    normalized = [
        (*row[:3], [rate / math.hypot(*row[3]) for rate in row[3]]) for row in rates
    ]
    assert_rows(features.build_unit_features(sessions), normalized)

    relabelled = with_label(sessions.drop("label"), plugin_list, plugin_label=1.0)
    assert_rows(relabelled.select("player", "label"), [("u1", 1.0), ("shared", 0.0)])


@pytest.mark.parametrize(
    "n_partitions, max_counter_columns", [(1, 90), (7, 90), (3, 0)]
)
def test_features_are_independent_of_partitioning_and_catalog_size(
    data, world, monkeypatch, n_partitions, max_counter_columns
):
    monkeypatch.setattr(sessions_module, "MAX_COUNTER_COLUMNS", max_counter_columns)
    events = parse_events(data.log.repartition(n_partitions), data.catalog)
    sessions = features.build_labelled_sessions(events, data.catalog, data.plugin_list)
    rates = features.build_rate_features(sessions)
    expected = []
    for player, d, label, vector in brute_force.labelled_rates(world):
        bucket = brute_force.bucket(f"{player}|{d}|22", 100)
        expected.append(
            (player, d, label, vector, bucket, "train" if bucket < 70 else "test")
        )
    assert_rows(features.with_split(rates), expected)


def test_long_format_rates_are_independent_of_catalog_size(data, monkeypatch):
    expected = features.compute_action_rates(data.usable_with_counts(dense=False))
    monkeypatch.setattr(sessions_module, "MAX_COUNTER_COLUMNS", 0)
    actual = features.compute_action_rates(data.usable_with_counts(dense=False))
    assert_rows(actual.select(expected.columns), expected.collect())


def test_proportional_counts_produce_identical_unit_vectors(spark):
    rows = [("u1", DAY, 1.0, [2 * k, 0, 2 * k, 7 * k]) for k in range(1, 50)]
    rows += [("u2", DAY, 1.0, [k, 0, k, 0]) for k in range(1, 50)]
    schema = "player string, d string, label double, counts array<bigint>"
    assert (
        features.build_unit_features(create_local_df(spark, rows, schema))
        .distinct()
        .count()
        == 2
    )


def test_normalize_handles_zero_and_extreme_magnitudes(spark):
    rows = [
        (0, [0.0, 0.0]),
        (1, [3e300, 4e300]),
        (2, [3e-300, 4e-300]),
        (3, [3.0, 4.0]),
    ]
    normalized = features.normalize(
        create_local_df(spark, rows, "id int, features array<double>")
    )
    assert_rows(normalized, [(0, [0.0, 0.0]), *((n, [0.6, 0.8]) for n in (1, 2, 3))])


def test_vectors_are_padded_and_truncated(spark):
    rows = [([], []), ([0, 3], [5.0, 6.0]), ([1], [7.0])]
    sparse = create_local_df(spark, rows, "slots array<int>, entries array<double>")
    dense = vectors.densify(F.col("slots"), F.col("entries"), 4)
    actual = sparse.select(
        dense, vectors.resize(dense, 2), vectors.resize(F.col("entries"), 3)
    )
    assert [tuple(row) for row in actual.collect()] == [
        ([0, 0, 0, 0], [0, 0], [0, 0, 0]),
        ([5, 0, 0, 6], [5, 0], [5, 6, 0]),
        ([0, 7, 0, 0], [0, 7], [7, 0, 0]),
    ]
