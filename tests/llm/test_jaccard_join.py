"""Tests for the MinHash join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cheatsift.llm import jaccard_join
from cheatsift.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from cheatsift.llm.minhash import Banding, band_hashes, choose_banding, ngram_hashes
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text


def _apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def _make_near_duplicate_docs() -> list[tuple[int, str]]:
    """Build a large near-threshold cluster, small clusters, a chain, duplicates and singletons."""
    rng = random.Random(0)
    chain_words = generate_text(1, 400).split()
    texts = [
        _apply_random_edits(generate_text(0, 150), rng.randint(0, 3), rng)
        for _ in range(90)
    ]
    texts += [
        _apply_random_edits(generate_text(10 + n // 3, 80), n % 3, rng)
        for n in range(30)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [generate_text(2, 60)] * 40 + [
        generate_text(100 + n, 70) for n in range(20)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-10))


def test_banding_maximizes_rows_per_band_for_target_recall():
    assert choose_banding(0.8, 0.9999, 256) == Banding(n_bands=31, n_rows=6)
    assert Banding(256 // 7, 7).recall(0.8) < 0.9999
    with pytest.raises(ValueError):
        choose_banding(0.1, 0.9999, 8)


@pytest.mark.parametrize("shift, similarity", [(10, 0.8), (30, 0.5)])
def test_band_collision_rate_matches_theory(shift, similarity):
    word_lists = [generate_text(seed, 94 + shift).split() for seed in range(1000)]
    texts = [
        " ".join(window)
        for words in word_lists
        for window in (words[:94], words[shift:])
    ]
    bands = band_hashes(*ngram_hashes(pa.array(texts), 5), Banding(31, 6))
    collisions = bands[0::2] == bands[1::2]
    assert collisions.mean() == pytest.approx(similarity**6, rel=0.15)
    assert collisions.any(axis=1).mean() == pytest.approx(
        Banding(31, 6).recall(similarity), abs=0.05
    )
    assert len(np.unique(bands[0::2])) == bands[0::2].size


def test_threshold_is_inclusive(spark):
    words = generate_text(0, 104).split()
    docs = [(1, " ".join(words)), (2, "\t".join(words[:84])), (3, " ".join(words[21:]))]
    assert_rows(
        cluster_near_duplicates(documents(spark, docs)),
        [(1, 1, 1), (2, 1, 1), (3, 3, 0)],
    )


def test_clusters_and_link_counts_match_brute_force(spark):
    docs = _make_near_duplicate_docs()
    assert_rows(
        cluster_near_duplicates(documents(spark, docs)),
        brute_force.jaccard_classes(docs),
    )


def test_clusters_match_brute_force_when_split_into_cliques_and_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 8)
    docs = _make_near_duplicate_docs()
    assert_rows(
        cluster_near_duplicates(documents(spark, docs)),
        brute_force.jaccard_classes(docs),
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_clusters_match_brute_force_without_broadcast(spark):
    rng = random.Random(1)
    docs = [
        (n, _apply_random_edits(generate_text(n % 3, 200), n % 2, rng))
        for n in range(30)
    ]
    assert_rows(
        cluster_near_duplicates(documents(spark, docs)),
        brute_force.jaccard_classes(docs),
    )


def test_large_near_duplicate_cluster_skips_tile_verification(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_verify_tile", None)
    text = F.concat(
        F.lit(f"{generate_text(0, 60)} visitor"),
        "id",
        F.lit(f" {generate_text(1, 60)}"),
    )
    docs_df = spark.range(20_000).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    summary_df = cluster_near_duplicates(docs_df).groupBy("class_id", "n_links").count()
    assert_rows(summary_df, [(0, 19_999, 20_000)])


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 100_000)
    docs = [*enumerate(EDGE_CASE_TEXTS), (20, "ONE "), (20, "ONE "), (None, "one")]
    docs += [
        (30, long_text),
        (31, f"{long_text} end"),
        (32, long_text[: len(long_text) // 2] + generate_text(1, 50_000)),
    ]
    assert_rows(
        cluster_near_duplicates(documents(spark, docs)),
        brute_force.jaccard_classes(docs),
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(0, 100)
    rows = [
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (5, generate_text(1, 100)),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert_rows(deduplicated_df.select("doc_id", "text"), [rows[0], *rows[3:]])
