"""Tests that each deterministic built-in query matches its reference SQL."""

import importlib

import pytest

from cheatsift.operators import verdicts
from cheatsift.plans.index import get_builtin_queries
from tests.compare import assert_matches_sql

QUERIES = get_builtin_queries()


def get_reference_sql(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, world_dir, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, world_dir), get_reference_sql(name), world_dir
        )
        > 0
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_root, name):
    data_dir = f"{sample_root}/sf0.01"
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
    )


@pytest.mark.parametrize("name", ["ensemble_vote_verdicts", "model_disagreement"])
def test_matches_sql_when_models_exceed_column_limit(
    spark, world_dir, monkeypatch, name
):
    monkeypatch.setattr(verdicts, "MAX_MODEL_COLUMNS", 2)
    assert_matches_sql(
        QUERIES[name](spark, world_dir), get_reference_sql(name), world_dir
    )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if sql := get_reference_sql(name):
        assert_matches_sql(result, sql, empty_dir)
    else:
        assert result.collect() == []
