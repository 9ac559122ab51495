"""Tests for building the op catalog from the manually maintained lookup."""

import pytest

from cheatsift.operators import catalog as catalog_module
from cheatsift.operators.catalog import load_catalog
from cheatsift.runtime import create_local_df
from cheatsift.sources.raw import read_op_lookup_csv, read_plugin_list_csv
from tests.compare import assert_rows
from tests.faults import small_splits
from tests.made_up import LOGIN, LOGOUT

SCHEMA = "line_no bigint, op string, player_idx int"
LOOKUP = [
    (9, LOGIN, 1),
    (2, LOGIN, 4),
    (10, LOGIN, -1),
    (11, LOGIN, None),
    (3, LOGOUT, 1),
    (4, None, 1),
    (5, " 5300040", 0),
    (6, "0410007", 2),
    (7, "5300041", -2),
]


@pytest.mark.parametrize("max_broadcast_ops", [100, 2])
def test_keeps_last_valid_row_and_assigns_slots_in_op_order(
    spark, monkeypatch, max_broadcast_ops
):
    monkeypatch.setattr(catalog_module, "MAX_BROADCAST_OPS", max_broadcast_ops)
    catalog = load_catalog(create_local_df(spark, LOOKUP, SCHEMA))
    expected = [
        (" 5300040", 0, 0, 1),
        ("0410007", 2, 1, 1),
        (LOGIN, 1, 2, 2),
        (LOGOUT, 1, 3, 1),
    ]
    assert_rows(catalog.table, expected)
    assert catalog.ops == [row[0] for row in expected]
    assert catalog.width == 4


@pytest.mark.parametrize("max_broadcast_ops", [100, 2])
def test_warns_on_invalid_conflicting_and_missing_ops(
    spark, caplog, monkeypatch, max_broadcast_ops
):
    monkeypatch.setattr(catalog_module, "MAX_BROADCAST_OPS", max_broadcast_ops)
    load_catalog(
        create_local_df(spark, [row for row in LOOKUP if row[1] != LOGOUT], SCHEMA)
    )
    ignored, conflicting, missing = caplog.messages
    assert (
        f"'{LOGIN}': 2" in ignored
        and "None: 1" in ignored
        and "'5300041': 1" in ignored
    )
    assert conflicting.endswith(f"['{LOGIN}']")
    assert missing.endswith(f"['{LOGOUT}']")


def test_valid_lookup_logs_no_warnings(spark, caplog):
    load_catalog(
        create_local_df(spark, [(1, LOGIN, 1), (2, LOGOUT, 1), (3, LOGOUT, 1)], SCHEMA)
    )
    assert caplog.messages == []


def test_csv_record_precedence_follows_file_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "0000001,1,spare,fields\n0000002,1\n0000002,2\n0000003,x\n"
    )
    (tmp_path / "b.csv").write_bytes(b"0000001,3\r\n0000004\r\n")
    catalog = load_catalog(read_op_lookup_csv(spark, str(tmp_path)))
    assert_rows(
        catalog.table.select("op", "player_idx"), [("0000001", 3), ("0000002", 2)]
    )


def test_unbalanced_quotes_in_comments_do_not_merge_rows(spark, tmp_path):
    comments = ['"new skill', 'a, "b", c', '"""', "", 'closed at last"']
    records = [f"000000{n},{n},{comment}" for n, comment in enumerate(comments)]
    (tmp_path / "ops.csv").write_text(
        "\r\n".join(records[:3]) + "\r" + "\n".join(records[3:])
    )
    lookup = read_op_lookup_csv(spark, str(tmp_path))
    assert_rows(lookup.drop("line_no"), [(f"000000{n}", n) for n in range(5)])


def test_keeps_last_row_across_input_splits(spark, tmp_path):
    (tmp_path / "ops.csv").write_text("".join(f"{LOGIN},{n}\n" for n in range(300)))
    with small_splits(spark):
        assert (
            load_catalog(read_op_lookup_csv(spark, str(tmp_path))).table.first()[1]
            == 299
        )


def test_plugin_list_fields_are_read_verbatim(spark, tmp_path):
    (tmp_path / "list.csv").write_text(
        '2016-03-01, u1 ,spare\n2016-03-01,""\n2016-03-02\n'
    )
    expected = [("2016-03-01", " u1 "), ("2016-03-01", ""), ("2016-03-02", None)]
    assert_rows(read_plugin_list_csv(spark, str(tmp_path)), expected)
