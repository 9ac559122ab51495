"""Tests for incrementally loaded tables, including replayed and interrupted loads."""

from datetime import timezone
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from cheatsift.jobs.feature_table import FeatureTable
from cheatsift.jobs.session_table import SessionTable
from cheatsift.operators.sessions import SESSION_COLUMNS
from cheatsift.runtime import create_local_df
from cheatsift.sinks import dated_table
from cheatsift.sinks.dated_table import DatePartitionedTable
from tests import brute_force
from tests.compare import assert_rows
from tests.faults import SimulatedStorageError, failing_commit
from tests.made_up import LOGIN, LOGOUT, line, make_log_df

SCHEMA = "d string, n int"


def test_replace_overwrites_only_specified_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    table.append(1, create_local_df(spark, [("01", 1), ("02", 1), ("03", 1)], SCHEMA))
    snapshot = table.read()
    unchanged_files = table.read(["01"]).inputFiles()

    table.replace(
        2, create_local_df(spark, [("02", 2), ("04", 2)], SCHEMA), ["02", "03", "04"]
    )
    table.append(1, create_local_df(spark, [("01", 9)], SCHEMA))

    assert_rows(table.read(), [("01", 1), ("02", 2), ("04", 2)])
    assert_rows(snapshot, [("01", 1), ("02", 1), ("03", 1)])
    assert table.read(["01"]).inputFiles() == unchanged_files
    assert [folder.rpartition("/")[2] for folder in table.superseded_folders()] == [
        "d=02",
        "d=03",
    ]


def test_reader_opens_without_schema_and_sees_later_loads(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        DatePartitionedTable(spark, str(tmp_path))
    writer = DatePartitionedTable(spark, str(tmp_path), SCHEMA)
    writer.append(3, create_local_df(spark, [("01", 3)], SCHEMA))
    reader = DatePartitionedTable(spark, str(tmp_path))
    for load_id in (4, 1):
        writer.append(load_id, create_local_df(spark, [("01", load_id)], SCHEMA))

    assert_rows(reader.read(), [("01", 1), ("01", 3), ("01", 4)])
    assert [load_id for load_id in range(6) if reader.has_load(load_id)] == [1, 3, 4]


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dated_table, "MAX_FOLDERS_PER_DATE", 2)
    schema = f"{SCHEMA}, load int"
    table = DatePartitionedTable(spark, str(tmp_path), schema, key=["n"])
    state = {("large", n): 0 for n in range(100)} | {("small", n): 0 for n in range(2)}
    table.upsert(0, create_local_df(spark, [(*key, 0) for key in state], schema))
    [large_file] = table.read(["large"]).inputFiles()

    for load_id, (upsert_key, delete_key) in enumerate(
        [(0, 1), (5, 0), (1, 7), (5, 2)], start=1
    ):
        upserts = [(date, upsert_key, load_id) for date in table.dates()]
        deletes = [(date, delete_key) for date in table.dates()]
        table.upsert(
            load_id,
            create_local_df(spark, upserts, schema),
            create_local_df(spark, deletes, SCHEMA),
        )
        state = {key: state[key] for key in state.keys() - deletes} | {
            row[:2]: load_id for row in upserts
        }
        assert_rows(
            DatePartitionedTable(spark, str(tmp_path)).read(),
            [(*k, v) for k, v in state.items()],
        )

    assert (
        large_file in table.read().inputFiles() and len(table.read().inputFiles()) <= 4
    )
    lookup_keys = create_local_df(spark, [(0,), (5,), (5,)], "n int")
    assert_rows(table.lookup(lookup_keys, ["large", "unknown"]), [("large", 5, 4)])


def test_sessions_aggregate_correctly_across_replayed_and_failed_loads(
    spark, data, world, tmp_path
):
    def apply_load(load_id: int) -> None:
        table.apply(data.log.where(F.col("line_id") % 3 == load_id), load_id)

    table = SessionTable(spark, str(tmp_path), data.catalog)
    apply_load(0)
    after_first_load = table.read().collect()
    with failing_commit(), pytest.raises(SimulatedStorageError):
        apply_load(1)
    assert_rows(table.read(), after_first_load)
    for load_id in (1, 1, 2, 0):
        apply_load(load_id)

    expected = []
    for key, session in brute_force.sessions(world["game_log"]).items():
        load_ids = [event.line_id % 3 for event in session]
        expected.append(
            (
                *key,
                *brute_force.compute_session_totals(session),
                min(load_ids),
                max(load_ids),
            )
        )
    assert_rows(
        table.read().select(*SESSION_COLUMNS, "first_load", "last_load"), expected
    )


def test_late_arriving_lines_update_session_status(spark, catalog, tmp_path):
    table = SessionTable(spark, str(tmp_path), catalog)
    statuses = []
    for load_id, (hour, op) in enumerate(
        [("12", LOGOUT), ("10", LOGIN), ("10", LOGIN)]
    ):
        table.apply(
            make_log_df(spark, [line(f"2016-03-01 {hour}:00:00", op, "u1")]), load_id
        )
        statuses += [row.status for row in table.read().collect()]
    assert statuses == ["unbalanced", "usable", "unbalanced"]


def test_late_reports_relabel_stored_features_idempotently(
    spark, data, world, tmp_path
):
    first_reported_ms = {}
    for d, player, listed_at in sorted(
        world["plugin_list"], key=lambda entry: entry[2]
    ):
        listed_ms = int(listed_at.replace(tzinfo=timezone.utc).timestamp() * 1000)
        first_reported_ms.setdefault((player, d), listed_ms)
    cutoff_ms = sorted(first_reported_ms.values())[len(first_reported_ms) // 2]
    is_early = F.unix_millis("listed_at") < cutoff_ms

    table = FeatureTable(spark, str(tmp_path))
    table.build(data.usable_with_counts(), data.plugin_list.where(is_early))
    assert table.merge_reports(data.plugin_list.where(~is_early))
    assert table.merge_reports(data.plugin_list) == []
    with patch.object(table.table, "lookup", wraps=table.table.lookup) as lookup_spy:
        table.merge_reports(data.plugin_list.where("d = '2016-02-27'"))
    assert lookup_spy.call_args.args[1] == ["2016-02-27"]

    expected = []
    for player, d, label, rates in brute_force.labelled_rates(world):
        listed_ms = first_reported_ms.get((player, d))
        first_label = float(listed_ms is None or listed_ms >= cutoff_ms)
        expected.append((player, d, first_label, label, listed_ms, rates))
    assert_rows(table.read(), expected)
