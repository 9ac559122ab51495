"""Tests for source mixing: target sizes, length-weighted sampling rates and copy counts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from cheatsift.llm.mixing import mix_sources, plan_mix, build_cyclic_weights
from cheatsift.runtime import create_local_df
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, with_clashing_columns

WEIGHTS = {"hot": 1.0, "middle": 2.0, "scarce": 5.0, "plain": 1.0, None: 2.0}


def _make_docs_df(spark, rows):
    docs_df = create_local_df(spark, rows, "doc_id bigint, text string, source string")
    return with_clashing_columns(docs_df)


def _make_weights_df(spark, source_weights):
    return create_local_df(spark, source_weights, "source string, weight double")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    sources = rng.choices(list(WEIGHTS), [45, 25, 2, 8, 20], k=1500)
    return [
        (n, "w " * int(rng.lognormvariate(4, 1.2)), source)
        for n, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def plan(spark, rows) -> dict:
    docs_by_source = defaultdict(list)
    for doc in plan_mix(
        _make_docs_df(spark, rows), _make_weights_df(spark, WEIGHTS.items()), 1.2
    ).collect():
        docs_by_source[doc.row.source].append(doc)
    return docs_by_source


def test_targets_are_allocated_by_weight_and_capped(plan):
    sizes = {source: sum(doc.size for doc in docs) for source, docs in plan.items()}
    targets = brute_force.source_targets(sizes, WEIGHTS, 1.2)
    assert targets["scarce"] == 2 * sizes["scarce"] and targets["hot"] < sizes["hot"]
    assert sizes["middle"] < targets["middle"] < 2 * sizes["middle"]
    for source, docs in plan.items():
        assert {doc.source_size for doc in docs} == {sizes[source]}
        assert [doc.target for doc in docs] == pytest.approx(
            [targets[source]] * len(docs)
        )


def test_sampling_rates_meet_targets_and_are_exponential_in_size(plan):
    for docs in plan.values():
        assert sum(doc.size * doc.rate for doc in docs) == pytest.approx(
            docs[0].target, abs=0.26
        )
        coefficients = [
            math.log(doc.rate) / doc.size for doc in docs if 0 < doc.rate < 2
        ]
        assert coefficients == pytest.approx(coefficients[:1] * len(coefficients))


def test_copy_counts_are_rounded_rates_and_approximate_targets(plan):
    for docs in plan.values():
        assert all(
            math.floor(doc.rate) <= doc.copies <= math.ceil(doc.rate) <= 2
            for doc in docs
        )
        rounding_error = sum(doc.size * doc.copies for doc in docs) - docs[0].target
        assert abs(rounding_error) <= max(doc.size for doc in docs) / 2


@pytest.mark.usefixtures("many_tasks", "nothing_fits_broadcast")
def test_copy_counts_are_independent_of_partitioning(spark, rows, plan):
    docs_df = _make_docs_df(spark, rows[::-1]).repartition(5)
    mixed_df = mix_sources(docs_df, _make_weights_df(spark, WEIGHTS.items()), 1.2)
    expected_copies = Counter(
        {doc.doc_id: doc.copies for docs in plan.values() for doc in docs}
    )
    assert Counter(doc.doc_id for doc in mixed_df.collect()) == expected_copies


def test_rate_is_uniform_per_source_without_length_weighting(spark):
    rows = [(1, "w " * 10, "a"), (2, "w " * 90, "a"), (3, "w " * 100, "b")]
    weights_df = _make_weights_df(spark, [("a", 1.0), ("b", 3.0)])
    plan_df = plan_mix(
        _make_docs_df(spark, rows), weights_df, budget_share=1.0, length_power=0
    )
    assert_rows(plan_df.select("doc_id", "rate"), [(1, 0.5), (2, 0.5), (3, 1.5)])


def test_handles_edge_case_rows(spark):
    rows = [(n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "w w", None)
    ] * 2
    rows += [(20, "w " * 300_000, "a"), (21, "w w", "unlisted")]
    rows += [(22, "w", "zero"), (23, "", "blank")]
    weights = [
        ("a", 1.0),
        ("a", 1.0),
        (None, 1.0),
        ("zero", 0.0),
        ("zero", None),
        ("blank", 9.0),
    ]
    plan_df = plan_mix(
        _make_docs_df(spark, rows), _make_weights_df(spark, weights), budget_share=5
    )
    doc_sizes = [
        (doc_id, len(brute_force.split_words(text)), source)
        for doc_id, text, source in rows
    ]
    expected = [
        (n, size, 2 * (size > 0 and source in ("a", None)))
        for n, size, source in doc_sizes
    ]
    assert_rows(
        plan_df.dropna(subset=["source_size", "target"])["doc_id", "size", "copies"],
        expected,
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a10", "a2", "\uffff", "🦩", None]
    docs_df = _make_docs_df(spark, [(0, "", source) for source in sources[::-1] * 2])
    assert_rows(
        build_cyclic_weights(docs_df, [5.0, 2.0, 1.0]),
        zip(sources, [5.0, 2.0, 1.0] * 2),
    )
