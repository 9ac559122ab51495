"""Tests comparing approximate results with exact values computed in Python."""

import logging
from collections import Counter, defaultdict

import numpy as np
import pytest

from cheatsift.operators import sketches
from cheatsift.operators.lookalikes import find_similar_sessions
from cheatsift.plans import behaviour, logs, rates
from cheatsift.runtime import create_local_df
from tests import brute_force
from tests.made_up import OPS

EXAMPLES_SCHEMA = "player string, d string, label double, features array<double>"


def test_active_player_counts_are_exact_for_small_groups(spark, world, world_dir):
    groups = defaultdict(list)
    for event in brute_force.events(world["game_log"]):
        for key in (
            (event.d, event.op),
            (event.d, "ALL"),
            ("ALL", event.op),
            ("ALL", "ALL"),
        ):
            groups[key].append(event.player)
    actual = {
        row[:2]: row[2:]
        for row in logs.approx_active_players(spark, world_dir).collect()
    }
    assert actual == {
        key: (len(players), len(set(players))) for key, players in groups.items()
    }


def test_large_active_player_counts_are_within_tolerance_and_ignore_duplicates(spark):
    events = spark.range(200_000).selectExpr(
        "'day' AS d", "'op' AS op", "string(id) AS player"
    )
    baseline, with_duplicates = (
        {row.approx_players for row in sketches.estimate_active_players(df).collect()}
        for df in (events, events.union(events).repartition(5))
    )
    assert all(estimate == pytest.approx(200_000, rel=0.03) for estimate in baseline)
    assert baseline == with_duplicates


def assert_heavy_hitters(actual, counts: Counter) -> None:
    daily_totals = Counter()
    for (d, _), n in counts.items():
        daily_totals[d] += n
    reported = {(row.d, row.player): row for row in actual.collect()}
    assert {key for key, n in counts.items() if n >= daily_totals[key[0]] / 100} <= set(
        reported
    )
    for key, row in reported.items():
        assert (
            row.day_events == daily_totals[row.d]
            and counts[key] >= row.day_events / 200
        )
        assert abs(row.approx_events - counts[key]) <= row.day_events / 200


def test_finds_heavy_hitters_in_game_log(spark, world, world_dir):
    counts = Counter(
        (event.d, event.player) for event in brute_force.events(world["game_log"])
    )
    assert_heavy_hitters(logs.approx_heavy_players(spark, world_dir), counts)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    counts = Counter({("day", f"u{n}"): 1 for n in range(60_000)})
    counts.update({("day", "flood"): 38_000, ("day", ""): 1001, ("day", "busy"): 499})
    events = create_local_df(
        spark, counts.elements(), "d string, player string"
    ).repartition(6)
    assert_heavy_hitters(sketches.find_heavy_hitters(events), counts)


def test_rate_quantiles_are_within_rank_error_bound(spark, world, world_dir):
    sorted_rates = np.sort(
        [row[3] for row in brute_force.labelled_rates(world)], axis=0
    )
    n = len(sorted_rates)
    actual = rates.approx_rate_quantiles(spark, world_dir).collect()
    assert sorted((row.op, row.k) for row in actual) == [
        (op, k) for op in OPS for k in range(1, 32)
    ]
    for row in actual:
        ranks = (
            np.flatnonzero(np.isclose(sorted_rates[:, OPS.index(row.op)], row.cut)) + 1
        )
        assert (
            row.n_sessions == n and abs(ranks - row.k * n / 32).min() <= 0.005 * n + 1
        )


def assert_similar_sessions(actual, examples) -> None:
    vectors = {(player, d): np.array(vector) for player, d, _, vector in examples}
    plugin_keys = {(player, d) for player, d, label, _ in examples if label == 0}
    expected_keys = {
        key
        for key, vector in vectors.items()
        if key not in plugin_keys
        and any(
            other[0] != key[0] and vector @ vectors[other] >= 0.95
            for other in plugin_keys
        )
    }
    rows = actual.collect()
    matched_keys = {(row.player, row.d) for row in rows}
    assert len(matched_keys) == len(rows) and matched_keys <= expected_keys
    assert len(matched_keys) >= 0.9 * len(expected_keys) > 0
    for player, d, match_player, match_d, similarity in rows:
        assert (match_player, match_d) in plugin_keys and match_player != player
        assert similarity == pytest.approx(
            vectors[player, d] @ vectors[match_player, match_d]
        )
        assert similarity >= 0.95


def test_finds_similar_sessions_in_game_log(spark, data, world_dir):
    assert_similar_sessions(
        behaviour.lookalike_sessions(spark, world_dir), data.examples().collect()
    )


def test_finds_similar_sessions_when_buckets_span_many_tiles(spark):
    """A third of the sessions are duplicates that match only the same player's plugin sessions."""
    rng = np.random.default_rng(4)
    vectors = brute_force.normalize_vectors(rng.random((600, 14)) ** 2).tolist()
    examples = [
        (f"u{n % 200}", f"d{n}", float(n % 2), vector)
        for n, vector in enumerate(vectors)
    ]
    examples += [
        ("loner", f"d{n}", float(n % 2), [1.0] + [0.0] * 13) for n in range(300)
    ]
    examples += [
        (f"twin{n}", "d", 1.0, vector) for n, vector in enumerate(vectors[:80:2])
    ]
    actual = find_similar_sessions(
        create_local_df(spark, examples, EXAMPLES_SCHEMA), width=14, tile_rows=16
    )
    assert_similar_sessions(actual, examples)


def test_comparison_count_grows_subquadratically(spark, caplog):
    """Each session has about 20 events drawn from a highly skewed distribution over 60 ops."""
    rng = np.random.default_rng(5)
    comparison_counts = []
    for n in (3000, 30_000):
        op_weights = rng.gamma(0.15, 1, (n, 60)) / np.arange(1, 61) ** 0.5
        counts = rng.poisson(20 * op_weights / op_weights.sum(axis=1, keepdims=True))
        vectors = brute_force.normalize_vectors(
            np.column_stack([counts, np.ones((n, 2))])
        )
        is_ordinary = np.arange(n) % 7 > 0
        rows = zip(
            map(str, range(n)), ["d"] * n, is_ordinary.astype(float), vectors.tolist()
        )
        with caplog.at_level(logging.INFO, "cheatsift.operators.lookalikes"):
            n_matches = find_similar_sessions(
                create_local_df(spark, rows, EXAMPLES_SCHEMA), width=62
            ).count()
        comparison_counts.append(caplog.records[-1].args[0])

        blocks = np.array_split(vectors[is_ordinary], 20)
        max_sim = np.concatenate(
            [(block @ vectors[~is_ordinary].T).max(axis=1) for block in blocks]
        )
        assert (
            0
            < 0.9 * (max_sim >= 0.95).sum()
            <= n_matches
            <= (max_sim >= 0.95 - 1e-9).sum()
        )
    assert comparison_counts[1] < 25 * comparison_counts[0]
