"""Tests for corpus queries on sample tables, on empty tables and after executor loss."""

import hashlib
import re
from collections import Counter
from itertools import cycle
from urllib.parse import urlsplit

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor

from cheatsift.llm import queries, queries_sql
from cheatsift.llm.corpus import read_corpus_table, get_tokenizer_path
from tests.compare import assert_rows
from tests.faults import simulate_executor_loss
from tests.llm import brute_force

NATIVE_QUERIES = [queries.url_verdicts, queries.source_mix]
SQL_BY_QUERY = {
    queries.near_duplicate_classes: queries_sql.NEAR_DUPLICATE_CLASSES,
    queries.shared_line_removal: queries_sql.SHARED_LINE_REMOVAL,
    queries.quality_verdicts: queries_sql.RULE_STATISTICS,
    queries.repeated_passage_removal: queries_sql.REPEATED_PASSAGE_REMOVAL,
}


def _after_each_checkpoint(spark, monkeypatch, callback) -> None:
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_with_callback(df):
        checkpointed_df = original_checkpoint(df)
        callback(df)
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_with_callback)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_results_match_sql_with_executor_loss_after_each_checkpoint(
    spark, sample_root, monkeypatch, query
):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_root}/sf0.01/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(SQL_BY_QUERY[query])
    _after_each_checkpoint(spark, monkeypatch, lambda df: simulate_executor_loss(spark))
    assert_rows(
        query(spark, f"{sample_root}/sf0.01").select(expected.columns),
        expected.fetchall(),
    )


def test_quality_verdicts_are_independent_of_join_strategy(spark, sample_root, request):
    broadcast_result = queries.quality_verdicts(
        spark, f"{sample_root}/sf0.01"
    ).collect()
    assert any(not row.kept and not row.base_failed for row in broadcast_result)
    request.getfixturevalue("nothing_fits_broadcast")
    assert_rows(
        queries.quality_verdicts(spark, f"{sample_root}/sf0.01"), broadcast_result
    )


def test_round_trip_digests_match_sentencepiece(spark, sample_root):
    tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL)
    )
    expected = []
    for doc in read_corpus_table(spark, f"{sample_root}/sf0.01", "documents").collect():
        ids = tokenizer.encode(doc.text, add_eos=True)
        outputs = " ".join(map(str, ids)), tokenizer.decode(ids)
        digests = [hashlib.sha256(output.encode()).hexdigest() for output in outputs]
        expected.append((doc.doc_id, len(ids), *digests))
    assert_rows(queries.piece_round_trip(spark, f"{sample_root}/sf0.01"), expected)


@pytest.fixture
def run_without_python(spark, sample_root, monkeypatch):
    """Return a function that collects a query on the sample tables and asserts it is JVM-only."""

    def run_query(query) -> list:
        step_dfs = []
        _after_each_checkpoint(spark, monkeypatch, step_dfs.append)
        step_dfs.append(query(spark, f"{sample_root}/sf0.01"))
        plans = "".join(
            df._jdf.queryExecution().executedPlan().toString() for df in step_dfs
        )
        assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)
        return step_dfs[-1].collect()

    return run_query


def test_url_verdicts_use_longest_matching_rule(spark, sample_root, run_without_python):
    urls = dict(
        read_corpus_table(spark, f"{sample_root}/sf0.01", "pages")
        .drop("html")
        .collect()
    )
    rows = run_without_python(queries.url_verdicts)
    assert sorted(row.page_id for row in rows) == sorted(urls)
    for row in rows:
        url = urlsplit(urls[row.page_id])
        matching_rules = {
            host + path: verdict
            for verdict, host, path in queries.URL_RULES
            if f".{url.hostname}".endswith(f".{host}") and url.path.startswith(path)
        }
        rule = max(matching_rules, key=len, default=None)
        verdict = matching_rules.get(rule, "block" if row.purity >= 0.8 else "allow")
        assert row[1:5] == (url.hostname, url.path, rule, verdict)


def test_source_mix_approximates_target_sizes(spark, sample_root, run_without_python):
    docs = read_corpus_table(spark, f"{sample_root}/sf0.01", "documents").collect()
    mix_by_doc_id = {row.doc_id: row for row in run_without_python(queries.source_mix)}
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc in docs:
        source_sizes[doc.source] += len(brute_force.split_words(doc.text))
        sampled_sizes[doc.source] += mix_by_doc_id[doc.doc_id].taken
    targets = brute_force.source_targets(
        source_sizes, dict(zip(sorted(source_sizes), cycle([5, 2, 1])))
    )
    assert {
        doc.source: mix_by_doc_id[doc.doc_id].target for doc in docs
    } == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.05)


@pytest.mark.parametrize(
    "query",
    [*NATIVE_QUERIES, *SQL_BY_QUERY, queries.piece_round_trip],
    ids=lambda query: query.__name__,
)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
