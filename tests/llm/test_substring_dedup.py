"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from cheatsift.llm import substring_dedup
from cheatsift.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text


def _assert_matches_brute_force(spark, docs, n_words=20):
    removed_by_doc = brute_force.repeated_word_positions(docs, n_words)
    expected = []
    for doc_id, text in docs:
        words, removed_positions = (
            brute_force.split_words(text),
            removed_by_doc[doc_id, text or ""],
        )
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                sorted(removed_positions),
                remaining_words,
            )
        )
    actual = []
    for row in remove_repeated_passages(documents(spark, docs), n_words).collect():
        removed_positions = [pos for span in row.removed for pos in range(*span)]
        actual.append((*row[:3], removed_positions, brute_force.split_words(row.text)))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_minimum_duplicate_length_is_twenty_words(spark):
    words = generate_text(0, 20).split()
    twenty_words = "\t".join(words)
    nineteen_words = " ".join(words[1:])
    docs = [
        (1, " ".join(words)),
        (2, f"before\n{twenty_words}  after"),
        (3, f"x{words[0]} {nineteen_words}"),
    ]
    rows = sorted(remove_repeated_passages(documents(spark, docs)).collect())
    assert [row.n_removed for row in rows] == [0, 20, 0]
    assert (rows[1].removed, rows[1].text) == ([(1, 21)], "before\n  after")


@pytest.mark.usefixtures("many_tasks")
def test_deduplicates_overlapping_and_frequent_passages(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "AUTOMATON_BYTES", 500)
    rng = random.Random(0)
    source_words = generate_text(0, 600).split()

    def sample_excerpt() -> str:
        start = rng.randrange(len(source_words))
        return " ".join(source_words[start : start + rng.randint(10, 70)])

    suffixes = [generate_text(1, 60), "", ""] * 50
    parts = [
        [sample_excerpt(), generate_text(n + 2, 15), sample_excerpt(), suffix]
        for n, suffix in enumerate(suffixes)
    ]
    _assert_matches_brute_force(spark, list(enumerate(map(" ".join, parts), start=-20)))


@pytest.mark.parametrize("n_words", [2, 11, 20])
def test_handles_small_vocabulary(spark, n_words):
    rng = random.Random(n_words)
    texts = [
        " ".join(rng.choices("ab", [6, 1], k=rng.randint(0, 80))) for _ in range(120)
    ]
    _assert_matches_brute_force(
        spark, list(enumerate([*texts, "c " * 90, "c d " * 50])), n_words
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 100_000)
    short_text = generate_text(1, 30)
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, f"{generate_text(2, 50)} {long_text[-500:]}"),
        (None, short_text),
    ]
    docs += [
        (30, short_text),
        (30, short_text),
        (30, f"{short_text} more"),
        (None, None),
    ]
    _assert_matches_brute_force(spark, docs)


@pytest.mark.parametrize("shard_bytes", [1000, 2**20])
def test_duplicate_and_null_ids_are_sharded_deterministically_without_skew(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", shard_bytes)
    docs = [
        ([7, None, n][n % 3], f"{generate_text(n + 9, 10)} {generate_text(n % 9, 25)}")
        for n in range(300)
    ]
    _assert_matches_brute_force(spark, docs)
    shards, _ = substring_dedup._group_by_shard(documents(spark, docs))
    assert max(row["count"] for row in shards.count().collect()) < 30


def test_grouped_shard_comparison_finds_all_duplicates(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "CIRCLE_BITS", 2)
    shared_prefix = generate_text(0, 40)
    intra_doc_duplicate = generate_text(1, 25)
    texts = [
        f"{shared_prefix} {generate_text(n + 100, 9)} {generate_text(n // 2 + 2, 22)}"
        for n in range(120)
    ]
    _assert_matches_brute_force(
        spark, list(enumerate([*texts, f"{intra_doc_duplicate} {intra_doc_duplicate}"]))
    )


def test_deduplicates_very_long_texts_and_words(spark):
    long_word = "x" * 3_000_000
    long_text = generate_text(0, 500_000)
    texts = [
        long_text,
        long_text,
        *(
            f"{generate_text(1, 10)} {long_word}{suffix} {generate_text(2, 10)}"
            for suffix in "aab"
        ),
    ]
    result_df = remove_repeated_passages(documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    assert [row[0] for row in result_df.select("n_removed").collect()] == [
        0,
        500_000,
        0,
        21,
        0,
    ]


def test_texts_are_shuffled_once(spark):
    result_df = remove_repeated_passages(
        documents(spark, [(n, generate_text(0, 30)) for n in range(9)])
    )
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("ReusedExchange") == 3
