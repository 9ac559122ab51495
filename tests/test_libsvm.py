"""Tests for loading saved LIBSVM features. The malformed lines are synthetic."""

from cheatsift.jobs.exports import load_saved_features
from cheatsift.operators import libsvm
from cheatsift.runtime import create_local_df
from tests.compare import assert_rows

SKIPPED = [None, "", " \t", "# 1 1:2", "  #"]
WELL_FORMED = {
    "1.0 1:1.5 2:0.0 3:2 4:4": (1.0, [1.5, 0, 2, 4]),
    "1.0 1:1.5 2:0.0": (1.0, [1.5, 0, 0, 0]),
    "\t0   2:1e-3 004:+2E2 \r": (0.0, [0, 0.001, 0, 200]),
    "-0.0 3:-0.0": (0.0, [0, 0, 0, 0]),
    "+10e-1": (1.0, [0, 0, 0, 0]),
}
MALFORMED = {
    "1 1:": "bad_token",
    "1 1:NaN": "bad_token",
    "1 1:.5": "bad_token",
    "1 1:1d": "bad_token",
    "1\t1:1": "bad_token",
    "1 1:1:1": "bad_token",
    "1 1.0:1": "bad_token",
    "1:1 2:1": "bad_token",
    "-1.0 1:1": "bad_label",
    "2": "bad_label",
    "1 0:1": "index_out_of_range",
    "1 5:1": "index_out_of_range",
    f"1 {'9' * 400}:1": "index_out_of_range",
    "1" + " 9:1" * 30_000: "index_out_of_range",
    "1 2:1 1:1": "index_out_of_order",
    "1 1:1 1:1": "index_out_of_order",
    "1 1:1 3:1 3:1": "index_out_of_order",
    "1 1:-2": "bad_value",
    "1 1:1e999": "bad_value",
}


def make_libsvm_df(spark, lines):
    return create_local_df(spark, enumerate(lines), "example_id bigint, line string")


def test_malformed_lines_are_quarantined_with_reason(spark, tmp_path, caplog):
    lines = [*WELL_FORMED, *MALFORMED, *SKIPPED]
    examples = load_saved_features(make_libsvm_df(spark, lines), str(tmp_path), width=4)

    assert_rows(
        examples, [(n, *example) for n, example in enumerate(WELL_FORMED.values())]
    )
    quarantine = [
        (lines.index(line), reason, line) for line, reason in MALFORMED.items()
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/malformed"), quarantine)
    assert f"Set aside {len(MALFORMED)} malformed" in caplog.text


def test_sparse_examples_contain_only_explicit_indices(spark):
    parsed = libsvm.parse_lines(make_libsvm_df(spark, ["1 2:5 200:0", "0", "1 201:1"]))
    assert_rows(
        libsvm.to_sparse_examples(parsed),
        [(0, 1.0, [1, 199], [5.0, 0.0]), (1, 0.0, [], [])],
    )
