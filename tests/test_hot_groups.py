"""Data skew tests: hot keys must produce correct results and be distributed across tasks."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from cheatsift import runtime
from cheatsift.operators import ordered
from cheatsift.operators.skew import join_lookup, salted_join
from cheatsift.plans import (
    behaviour,
    behaviour_sql,
    cases,
    cases_sql,
    logs,
    logs_sql,
    sessions,
    sessions_sql,
)
from cheatsift.runtime import create_local_df
from tests.compare import assert_matches_sql, assert_rows

pytestmark = pytest.mark.usefixtures("many_tasks")

SCHEMA = "key string, at int, amount bigint"


@pytest.fixture
def rows() -> list[tuple]:
    rng = random.Random(3)
    sizes = {"": 1, "a": 2, "hot": 3000, "warm": 400, "z": 30}
    return [
        (key, at, rng.randint(-5, 9))
        for key, size in sizes.items()
        for at in range(size)
    ]


def largest_task_share(df) -> float:
    counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_running_totals(spark, rows):
    df = create_local_df(spark, rows, SCHEMA)
    actual = ordered.with_running_totals(df, ["key"], ["at"], ["amount"])
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        sums = list(accumulate(row[2] for row in group))
        expected += [
            (*row, running, sums[-1]) for row, running in zip(group, sums, strict=True)
        ]
    assert_rows(
        actual.select("key", "at", "amount", "amount_running", "amount_total"), expected
    )
    assert largest_task_share(actual) < 0.6


def test_global_row_numbers(spark, rows):
    actual = ordered.with_position(
        create_local_df(spark, rows, SCHEMA), [F.desc("amount"), "key", "at"]
    )
    ranked = sorted(rows, key=lambda row: (-row[2], row[0], row[1]))
    expected = [
        (*row, position, len(rows)) for position, row in enumerate(ranked, start=1)
    ]
    assert_rows(
        actual.select("key", "at", "amount", "position", "n_positions"), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_key(spark, rows, how):
    df = create_local_df(spark, [*rows, (None, 0, 0)], SCHEMA)
    entries = [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4), (None, 5)]
    lookup = create_local_df(spark, entries, "key string, value int").hint("merge")
    actual = salted_join(df, lookup, ["key"], how)
    assert_rows(actual, df.join(lookup, "key", how).collect())
    assert how == "left_anti" or largest_task_share(actual) < 0.5


@pytest.mark.parametrize("player_bytes, broadcast", [(10, True), (60_000, False)])
def test_lookup_with_oversized_join_keys_is_not_broadcast(
    spark, capsys, player_bytes, broadcast
):
    lookup = spark.range(1200).selectExpr(f"rpad(id, {player_bytes}, 'x') AS player")
    assert (
        runtime.fits_broadcast(lookup.selectExpr("array(struct(map(1, player)))"))
        == broadcast
    )
    join_lookup(
        spark.range(3).selectExpr("string(id) AS player"), lookup, ["player"]
    ).explain()
    assert ("BroadcastHashJoin [player" in capsys.readouterr().out) == broadcast


@pytest.mark.parametrize("n_rows", [3433, 9])
def test_lag_and_lead_across_range_partitions(spark, rows, monkeypatch, n_rows):
    """With only nine rows, range partitions are smaller than the lag/lead offset."""
    monkeypatch.setattr(ordered, "MIN_HOT_ROWS", 2)
    rows = rows[:n_rows]
    offsets = {
        "before": ("amount", -1),
        "after": ("amount", 1),
        "beyond": ("amount", 2),
    }
    actual = ordered.with_neighbours(
        create_local_df(spark, rows, SCHEMA), ["key"], ["at"], offsets
    )
    amounts = {row[:2]: row[2] for row in rows}
    expected = [
        (*row, *(amounts.get((row[0], row[1] + n)) for n in (-1, 1, 2))) for row in rows
    ]
    assert_rows(actual, expected)
    assert n_rows < 100 or largest_task_share(actual) < 0.6


@pytest.mark.parametrize(
    "query, sql",
    [
        (sessions.login_logout_stints, sessions_sql.LOGIN_LOGOUT_STINTS),
        (sessions.overnight_online_hours, sessions_sql.OVERNIGHT_ONLINE_HOURS),
        (sessions.session_duration_ranking, sessions_sql.SESSION_DURATION_RANKING),
        (behaviour.action_sequence_patterns, behaviour_sql.ACTION_SEQUENCE_PATTERNS),
        (cases.plugin_list_outcomes, cases_sql.PLUGIN_LIST_OUTCOMES),
        (logs.player_index_discovery, logs_sql.PLAYER_INDEX_DISCOVERY),
        (logs.log_delivery_lag, logs_sql.LOG_DELIVERY_LAG),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_queries_match_sql_with_hot_keys_and_broadcast_disabled(
    spark, world_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(ordered, "MIN_HOT_ROWS", 10)
    monkeypatch.setattr(ordered, "shuffle_partitions", lambda spark: 50)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(query(spark, world_dir), sql, world_dir)
