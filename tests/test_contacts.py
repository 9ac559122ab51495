"""Tests comparing personalised PageRank on a synthetic contact graph with the exact solution."""

import random

import numpy as np
import pytest

from cheatsift import runtime
from cheatsift.operators.contacts import compute_contact_risks
from cheatsift.runtime import create_local_df
from tests.made_up import ACTIONS, LOGIN, line, make_log_df

TIME = "2016-03-01 10:00:00"


def collect_contact_risks(spark, catalog, lines, seeds, **options):
    plugin_list = create_local_df(
        spark, [(player,) for player in seeds], "player string"
    )
    return sorted(
        compute_contact_risks(
            make_log_df(spark, lines), catalog, plugin_list, **options
        ).collect()
    )


@pytest.mark.parametrize("follow, max_broadcast_bytes", [(0.85, 2**20), (0.1, 0)])
def test_risks_match_exact_pagerank(
    spark, catalog, monkeypatch, follow, max_broadcast_bytes
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    rng = random.Random(1)
    names = [f"u{n:02d}" for n in range(30)]
    lines = [line(TIME, LOGIN, name) for name in [*names, ""]]
    lines += [
        line(TIME, ACTIONS[0], player) + ",u01" for player in ("never logged in", "")
    ]
    adjacency = np.zeros((30, 30))
    for _ in range(150):
        sender, partners = rng.randrange(20), rng.choices(range(29), k=2)
        partner_fields = ",".join(f" {names[partner]}" for partner in partners)
        lines.append(
            f"{line(TIME, ACTIONS[0], names[sender])},{partner_fields},never logged in,,x"
        )
        adjacency[sender, list(set(partners) - {sender})] += 1

    is_seed = np.isin(names, ["u03", "u25"])
    out_degree = adjacency.sum(axis=1, keepdims=True)
    teleport = is_seed / is_seed.sum()
    transitions = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), teleport
    )
    expected = np.linalg.solve(
        np.eye(30) - follow * transitions.T, (1 - follow) * teleport
    )

    rows = collect_contact_risks(
        spark, catalog, lines, ["u03", "u03", "u25", "stranger", None], follow=follow
    )
    assert [row[:4] for row in rows] == list(
        zip(names, is_seed, out_degree[:, 0], adjacency.sum(axis=0))
    )
    assert (
        np.abs([row.risk for row in rows] - expected).sum() <= 1e-4
        and rows[-1].risk == 0
    )


def test_returns_no_rows_when_no_account_is_listed(spark, catalog):
    assert (
        collect_contact_risks(spark, catalog, [line(TIME, LOGIN, "u1")], ["U1"]) == []
    )
