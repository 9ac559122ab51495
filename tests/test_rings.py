"""Tests for login rings (accounts that log in together) against a brute-force pairwise search."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from cheatsift import runtime
from cheatsift.operators import crowds
from cheatsift.operators.components import find_connected_components
from cheatsift.operators.rings import find_login_rings
from cheatsift.runtime import create_local_df
from tests.compare import assert_rows

LOGINS_SCHEMA = "player string, server string, d string, ms bigint"


def components(edges) -> dict[str, set[str]]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def brute_force_rings(logins, listed_players):
    players_by_login_key = defaultdict(set)
    dates_by_pair = defaultdict(set)
    for player, *login_key in logins:
        players_by_login_key[tuple(login_key)] |= {player} - {""}
    for (_, d, _), players in players_by_login_key.items():
        for pair in combinations(sorted(players), 2):
            dates_by_pair[pair].add(d)
    edges = [
        pair for pair, shared_dates in dates_by_pair.items() if len(shared_dates) >= 3
    ]
    return [
        (
            player,
            min(ring),
            len(ring),
            sum(player in edge for edge in edges),
            len(ring & listed_players),
        )
        for player, ring in components(edges).items()
    ]


@pytest.mark.parametrize(
    "max_party, broadcast", [(1, True), (8, True), (8, False), (1000, True)]
)
def test_rings_match_brute_force_with_skewed_login_times(
    spark, monkeypatch, max_party, broadcast
):
    if not broadcast:
        monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(crowds, "BLOCK_COHORTS", 16)
    rng = random.Random(11)
    players = ["", *(f"u{n}" for n in range(260))]
    logins = []
    for day in range(6):
        restart_logins = [
            (player, "realm1", f"d{day}", 0) for player in rng.sample(players[:200], 70)
        ]
        farm_logins = [
            (player, "realm2", f"d{day}", n // 5)
            for n, player in enumerate(players)
            if rng.random() < 0.4
        ]
        random_logins = [
            (p, "realm3", f"d{day}", rng.randrange(60))
            for p in rng.choices(players, k=200)
        ]
        logins += restart_logins + farm_logins + random_logins + farm_logins[:20]
    listed_players = set(players[::7])
    entries = [(player,) for player in [*listed_players, *listed_players, None]]
    plugin_list = create_local_df(spark, entries, "player string")

    expected = brute_force_rings(logins, listed_players)
    assert len({row[1] for row in expected}) > 3
    actual = find_login_rings(
        create_local_df(spark, logins, LOGINS_SCHEMA), plugin_list, max_party=max_party
    )
    assert_rows(actual, expected)


def test_large_recurring_login_group_is_counted_without_enumerating_pairs(spark):
    n_players = 30_000
    logins = spark.range(3 * n_players).selectExpr(
        "format_string('u%05d', id DIV 3) AS player",
        "'realm1' AS server",
        "string(id % 3) AS d",
        "0L AS ms",
    )
    rings = find_login_rings(
        logins, create_local_df(spark, [("u00007",)], "player string")
    )
    summary = rings.groupBy("ring", "ring_size", "n_links", "n_listed").count()
    assert_rows(summary, [("u00000", n_players, n_players - 1, 1, n_players)])


@pytest.mark.usefixtures("many_tasks")
def test_connected_components_handle_long_chains(spark):
    rng = random.Random(2)
    nodes = [f"n{n:03d}" for n in rng.sample(range(600), 600)]
    chain = list(zip(nodes[:299], nodes[1:300], strict=True))
    star = [(nodes[300], leaf) for leaf in nodes[301:400]]
    random_edges = [tuple(rng.sample(nodes[400:], 2)) for _ in range(90)]
    edges = [*chain, *star, *random_edges, *chain[:5], ("loop", "loop")]
    roots = {node: min(component) for node, component in components(edges).items()}
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_rows(
        find_connected_components(create_local_df(spark, edges, "a string, b string")),
        expected,
    )
