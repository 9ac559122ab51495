"""Executor loss tests for queries that depend on sampled range boundaries or row numbers."""

import pytest

from cheatsift.plans import (
    behaviour,
    behaviour_sql,
    past_runs,
    past_runs_sql,
    sessions,
    sessions_sql,
)
from tests.compare import assert_matches_sql
from tests.faults import simulate_executor_loss


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "query, sql",
    [
        (sessions.session_duration_ranking, sessions_sql.SESSION_DURATION_RANKING),
        (past_runs.threshold_curves, past_runs_sql.THRESHOLD_CURVES),
        (behaviour.synchronized_login_rings, behaviour_sql.SYNCHRONIZED_LOGIN_RINGS),
    ],
    ids=["ranking", "curves", "rings"],
)
def test_executor_loss_after_checkpoints_preserves_results(
    spark, world_dir, monkeypatch, query, sql
):
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_with_executor_loss)
    result = query(spark, world_dir)
    for _ in range(2):
        assert assert_matches_sql(result, sql, world_dir) > 0
        simulate_executor_loss(spark)
