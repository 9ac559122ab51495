"""Tests for locally consistent parsing and the fingerprints derived from it."""

import random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from cheatsift.llm.fingerprints import fingerprint, estimate_similarity, extract_phrases
from cheatsift.runtime import create_local_df
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text


def _evaluate_on_texts(spark, texts, column):
    rows = (
        documents(spark, enumerate(texts))
        .coalesce(1)
        .select("doc_id", column)
        .collect()
    )
    return [value for _, value in sorted(rows)]


def _compute_similarities(spark, pairs):
    pairs_df = create_local_df(spark, pairs, "a string, b string")
    return [
        row[0]
        for row in pairs_df.select(
            estimate_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]


def test_fingerprints_match_iff_texts_match_regardless_of_adjacent_rows(spark):
    rng = random.Random(0)
    long_text = generate_text(0, 200_000)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 12))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + ".",
        "x" * 10**6,
        "x" * (10**6 + 1),
        "xy" * 5000,
    ] * 2
    rng.shuffle(texts)
    fingerprints = _evaluate_on_texts(spark, texts, fingerprint("text"))
    texts = [text or "" for text in texts]
    assert (
        len(set(fingerprints)) == len(set(texts)) == len(set(zip(fingerprints, texts)))
    )


def test_interior_phrases_are_shift_invariant(spark):
    passage = generate_text(0, 3000).encode()
    prefixes = [
        b"",
        b"x",
        b"xy",
        generate_text(1, 7).encode(),
        generate_text(2, 500).encode(),
    ]
    texts = [(prefix + passage + prefix).decode() for prefix in prefixes]
    interior_sets = []
    for prefix, phrases in zip(
        prefixes,
        _evaluate_on_texts(spark, texts, extract_phrases("text", min_bytes=12)),
    ):
        aligned = [
            (phrase_id, start - len(prefix), end - start)
            for phrase_id, start, end in phrases
        ]
        interior_range = range(3000, len(passage) - 3000)
        interior_sets.append(
            {
                phrase
                for phrase in aligned
                if phrase[1] in interior_range and phrase[2] < 200
            }
        )
    assert len(interior_sets[0]) > 500 and all(
        phrases == interior_sets[0] for phrases in interior_sets
    )


def test_phrases_with_same_id_have_same_bytes(spark):
    texts = [
        generate_text(0, 300) + generate_text(seed, 50) + generate_text(0, 300)
        for seed in range(5)
    ]
    bytes_by_id = {}
    for text, phrases in zip(
        texts, _evaluate_on_texts(spark, texts, extract_phrases("text", min_bytes=2))
    ):
        assert (0, len(text.encode())) in [phrase[1:] for phrase in phrases]
        for phrase_id, start, end in phrases:
            assert (
                bytes_by_id.setdefault(phrase_id, text.encode()[start:end])
                == text.encode()[start:end]
            )


@pytest.mark.parametrize(
    "other, low, high",
    [
        (lambda text, seed: "A shifted start. " + text, 0.9, 1),
        (
            lambda text, seed: text[: len(text) // 2] + generate_text(seed + 99, 200),
            0.27,
            0.37,
        ),
        (lambda text, seed: generate_text(seed + 99, 400), 0, 0.01),
    ],
    ids=["shifted", "half replaced", "unrelated"],
)
def test_similarity_reflects_text_overlap(spark, other, low, high):
    pairs = [
        (generate_text(seed, 400), other(generate_text(seed, 400), seed))
        for seed in range(40)
    ]
    assert low <= mean(_compute_similarities(spark, pairs)) <= high


def test_similarity_edge_cases(spark):
    pairs = [(None, ""), ("a", "a"), ("", "a"), ("a", "b")]
    assert _compute_similarities(spark, pairs) == [1.0, 1.0, 0.0, 0.0]
    assert _compute_similarities(spark, []) == []
    null_col = F.lit(None).cast("string")
    assert (
        spark.range(1).select(estimate_similarity(null_col, null_col)).first()[0]
        is None
    )
