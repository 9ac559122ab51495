"""End-to-end tests for the corpus pipeline and edge-case tests for each stage."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from cheatsift.llm.corpus import SCHEMAS, get_tokenizer_path
from cheatsift.llm.queries import PIECE_MODEL
from cheatsift.runtime import create_local_df
from tests.llm.made_up import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
    write_corpus,
)

FOOTER = "Every page of this made-up site ends with the same line."


def _row(doc_id: int | None, text: str | None, source: str | None = "web") -> tuple:
    return doc_id, text, None, source, text and len(text) or None


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = {n: f"{generate_text(n, 100)}\n{FOOTER}" for n in range(60)}
    # Add synthetic junk, a document that is too short and a near-duplicate.
    texts |= {n: generate_text(n, 100).replace(" ", "$$$ ") for n in range(60, 70)}
    texts |= {70: "Too short.", 71: f"{generate_text(3, 100)} more"}
    docs = [_row(n, text, "ab"[n % 2]) for n, text in texts.items()]
    labels = [(n, int(n < 60), 0) for n in range(10, 66)]
    data_dir = write_corpus(spark, tmp_path, documents=docs, labels=labels)

    encoded = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()
    filtered, line_deduped, doc_deduped, mixed = (
        spark.read.parquet(f"{tmp_path}/out/{name}").collect()
        for name, _ in corpus_pipeline.STAGES[:4]
    )
    assert sorted(doc.doc_id for doc in filtered) == [*range(60), 71]
    assert [doc.doc_id for doc in line_deduped if FOOTER in doc.text] == [59]
    assert all(doc.n_chars == len(doc.text) for doc in line_deduped)
    assert sorted(doc.doc_id for doc in doc_deduped) == list(range(60))
    assert Counter(doc.source for doc in mixed) == {"a": 60, "b": 30}

    tokenizer = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    expected = [(doc.doc_id, tokenizer.encode(doc.text, add_eos=True)) for doc in mixed]
    assert sorted((doc.doc_id, doc.ids) for doc in encoded) == sorted(expected)
    assert all(doc.lossless for doc in encoded)


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("quality_rules", 4),
        ("line_dedup", 16),
        ("jaccard_join", 11),
        ("source_mixing", None),
        ("piece_encoding", 16),
    ],
)
def test_stages_handle_edge_cases_and_preserve_clashing_columns(
    spark, empty_corpus, name, n_rows
):
    rows = [_row(n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        _row(20, generate_text(0, 60))
    ] * 2
    rows += [_row(None, generate_text(1, 60), None), _row(21, generate_text(2, 50_000))]
    docs_df = with_clashing_columns(create_local_df(spark, rows, SCHEMAS["documents"]))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, empty_corpus)
    actual = result_df.collect()
    assert actual and n_rows in (None, len(actual))
    if name != "piece_encoding":
        extra_values = tuple(f"my {column}" for column in CLASHING_NAMES)
        assert result_df.dtypes == docs_df.dtypes
        assert set(map(tuple, actual)) <= {row + extra_values for row in rows}


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
