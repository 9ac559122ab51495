"""Tests for the physical plan properties that the jobs rely on to scale."""

import pytest

from cheatsift.operators import catalog as catalog_module
from cheatsift.plans import behaviour, features, logs, past_runs, sessions


@pytest.fixture
def plan_of(spark, world_dir, capsys):
    def explain(query) -> str:
        query(spark, world_dir).explain()
        return capsys.readouterr().out

    return explain


def test_parsing_does_not_shuffle(plan_of):
    plan = plan_of(logs.log_line_fields)
    assert "BroadcastHashJoin" in plan and "partitioning" not in plan


def test_sessions_prune_columns_and_preaggregate_before_single_shuffle(plan_of):
    after_shuffle, before_shuffle = plan_of(sessions.player_sessions).split(
        "hashpartitioning"
    )
    assert "HashAggregate" in after_shuffle and "partial_sum" in before_shuffle
    assert "ReadSchema: struct<line:string>" in before_shuffle
    assert "StringStartsWith(line,2016-)" in before_shuffle


def test_marker_regex_is_evaluated_once_per_line(plan_of):
    assert plan_of(features.normalized_features).count("(?<=PLAYER") == 1


@pytest.mark.parametrize(
    "query", [features.normalized_features, behaviour.action_timing_regularity]
)
def test_log_and_plugin_list_each_shuffle_once_without_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert plan.count("hashpartitioning") == 2 and "Python" not in plan


def test_top_suspects_apply_partial_window_limit_before_shuffle(plan_of):
    assert "row_number(), 20, Partial" in plan_of(past_runs.daily_top_suspects)


def test_approximate_curves_rescan_scores_without_sorting_or_materializing(plan_of):
    plan = plan_of(past_runs.approx_score_areas)
    assert (
        "FileScan" in plan
        and "partial_count" in plan
        and "rangepartitioning" not in plan
    )


def test_catalog_above_size_limit_is_not_broadcast(plan_of, monkeypatch):
    monkeypatch.setattr(catalog_module, "MAX_BROADCAST_OPS", 3)
    assert "Broadcast" not in plan_of(features.session_action_rates)
