"""Tests for quality rule statistics and isolation forest accuracy on held-out documents."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cheatsift.llm.corpus import read_corpus_table
from cheatsift.llm.isolation_forest import IsolationForest
from cheatsift.llm.quality import STATISTICS, fit_quality_model, assess_quality
from cheatsift.runtime import create_local_df
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_handles_edge_case_rows_and_base_rule_boundaries(spark):
    duplicate_lines = f"{generate_text(1, 15, 15)}\n" * 2
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 49),
        generate_text(0, 50),
        duplicate_lines + generate_text(2, 30),
        duplicate_lines + generate_text(2, 29),
    ]
    texts += [
        "a a a a",
        "x <b> & |\n \n \nx <b> & |\nx <b> & | ",
        generate_text(3, 100_000) + " #" * 9,
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(0, 50)),
        (None, generate_text(0, 50)),
    ]
    docs_df = documents(spark, rows)
    assessed_df = assess_quality(
        docs_df, fit_quality_model(docs_df, create_local_df(spark, [], LABELS_SCHEMA))
    )

    expected = []
    for doc_id, text in rows:
        statistics = brute_force.rule_statistics(text)
        failed = statistics[0] < 50 or 2 * statistics[4] > statistics[0]
        expected.append((doc_id, *statistics, failed, not failed))
    assert [row[-1] for row in expected[len(EDGE_CASE_TEXTS) :][:4]] == [
        False,
        True,
        True,
        False,
    ]
    assert_rows(
        assessed_df.select("doc_id", *STATISTICS[:5], "base_failed", "kept"), expected
    )


def test_isolation_forest_scores_outliers_highest():
    points = np.random.default_rng(0).normal(size=(2000, 3))
    forest = IsolationForest(points, np.ones(len(points), bool), 100, 256, seed=0)
    inlier_score, outlier_score = forest.scores(np.array([[0.0, 0, 0], [6, -6, 6]]))
    assert inlier_score < 0.45 and outlier_score > np.quantile(
        forest.scores(points), 0.999
    )


@pytest.mark.parametrize("junk_share", [0.05, 0.4])
def test_rejects_unlabelled_junk_across_corruption_types(spark, junk_share):
    # Generate synthetic junk by deliberately corrupting texts.
    corruptions = [
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "### "),
        lambda text: " ".join(word * 6 for word in text.split()),
    ]
    rng = random.Random(0)
    junk_flags = [rng.random() < junk_share for _ in range(1200)]
    texts = [generate_text(n, rng.randint(60, 200)) for n in range(len(junk_flags))]
    texts = [
        rng.choice(corruptions)(text) if is_junk else text
        for text, is_junk in zip(texts, junk_flags)
    ]
    labels = [(n, int(not junk_flags[n])) for n in range(600)] + [
        (None, 0),
        (700, None),
        (0, 1),
    ]
    docs_df = documents(spark, enumerate(texts))
    model = fit_quality_model(
        docs_df, create_local_df(spark, labels, LABELS_SCHEMA), max_sample=400
    )
    held_out = assess_quality(docs_df, model).where("doc_id >= 600").collect()
    assert np.mean([row.kept for row in held_out if not junk_flags[row.doc_id]]) >= 0.99
    assert np.mean([row.kept for row in held_out if junk_flags[row.doc_id]]) <= 0.05


def test_held_out_accuracy_on_sample_tables(spark, sample_root):
    docs_df, labels_df = (
        read_corpus_table(spark, f"{sample_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    is_held_out = F.xxhash64("doc_id") > 0
    assessed_df = assess_quality(
        docs_df, fit_quality_model(docs_df, labels_df.where(~is_held_out))
    )
    test_df = assessed_df.where("NOT base_failed").join(
        labels_df.where(is_held_out), "doc_id"
    )
    pass_rate_by_label = dict(
        test_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] >= 0.995 and pass_rate_by_label[0] <= 0.02


@pytest.mark.parametrize("quality", [0, 1])
def test_single_class_labels_give_infinite_threshold(spark, quality):
    docs_df = documents(spark, [(n, generate_text(n, 60)) for n in range(5)])
    labels_df = create_local_df(spark, [(n, quality) for n in range(5)], LABELS_SCHEMA)
    assert fit_quality_model(docs_df, labels_df).threshold == math.inf
