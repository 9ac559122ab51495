"""Tests for line-level deduplication across documents."""

import random
import zlib

import pytest

from cheatsift.llm.line_dedup import (
    deduplicate_lines,
    drop_shared_lines,
    build_keep_bitmaps,
)
from cheatsift.runtime import create_local_df
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text

FOOTER = "This footer is exactly forty points long"


def test_line_length_and_document_count_thresholds_are_inclusive(spark):
    short_line = "é" * 39
    rare_line = "Only four documents have this very long line."
    docs = [(n, f"{FOOTER}\n{short_line}\n{rare_line}") for n in range(4)]
    docs.append((9, f"\t{FOOTER.upper()} \r\n{short_line}\n{FOOTER}"))
    expected = [(n, 3, 1, f"{short_line}\n{rare_line}") for n in range(4)] + [
        (9, 3, 0, docs[-1][1])
    ]
    assert_rows(deduplicate_lines(documents(spark, docs)).drop("row"), expected)


def test_bitmaps_are_compressed_and_built_only_for_modified_documents(spark):
    docs = [(n, FOOTER) for n in range(1, 5)] + [
        (0, "short\n" * 8001 + FOOTER + "\nend")
    ]
    bitmaps = dict(
        build_keep_bitmaps(documents(spark, docs)).drop("text_hash").collect()
    )
    assert set(bitmaps) == {0, 1, 2, 3}
    assert zlib.decompress(bitmaps[0]) == b"\xff" * 1000 + bytes([0b10111111])
    assert len(bitmaps[0]) < 50


@pytest.mark.usefixtures("many_tasks", "tiny_batches")
@pytest.mark.parametrize("n_distinct, min_docs", [(4, 21), (60, 5)])
def test_deduplicates_across_partition_and_batch_boundaries(
    spark, n_distinct, min_docs
):
    rng = random.Random(n_distinct)
    lines = [f"{FOOTER} {n}" for n in range(n_distinct)]
    weights = [1 / (n + 1) for n in range(n_distinct)]
    docs = [
        (n, "\n".join(rng.choices(lines, weights, k=rng.randint(1, 9))))
        for n in range(-5, 35)
    ]
    result_df = deduplicate_lines(documents(spark, docs), min_docs=min_docs).drop("row")
    assert_rows(result_df, brute_force.remove_shared_lines(docs, min_docs=min_docs))


def test_handles_edge_case_rows(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, f"{generate_text(0, 200_000)}\n{FOOTER}\n" * 2),
        (None, FOOTER),
    ]
    docs += (
        [(60, FOOTER)] * 2
        + [(60, f"other\n{FOOTER}")]
        + [(n, FOOTER) for n in (61, 62, 63)]
    )
    docs += [(70, "A line that one id has in five rows is not yet common.")] * 5
    result_df = deduplicate_lines(documents(spark, docs)).drop("row")
    assert_rows(result_df, brute_force.remove_shared_lines(docs))


def test_updates_n_chars_only_for_modified_texts(spark):
    rows = [(n, f"{FOOTER}\nend", 44) for n in range(5)] + [(7, None, None)]
    docs_df = create_local_df(spark, rows, "doc_id bigint, text string, n_chars bigint")
    assert_rows(
        drop_shared_lines(docs_df), [(n, "end", 3) for n in range(4)] + rows[4:]
    )
