"""Tests for the BPE tokenizer, using the sentencepiece package as the reference."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cheatsift.llm import sentence_pieces
from cheatsift.llm.corpus import get_tokenizer_path
from cheatsift.llm.queries import PIECE_MODEL
from cheatsift.llm.sentence_pieces import SentencePieceModel, decode, encode, round_trip
from tests.compare import assert_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [
    " ",
    "  ",
    " " * 15,
    "▁",
    "\n",
    "\r",
    "a",
    "e",
    "th",
    "ing",
    "=",
    "-",
    "1",
    "漢",
    "🦩",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def model() -> SentencePieceModel:
    return SentencePieceModel(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def package() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=5), st.booleans(), st.booleans())
def test_round_trip_matches_reference_for_arbitrary_text(
    model, package, texts, add_bos, add_eos
):
    encoded = model.encode(pa.array(texts), add_bos, add_eos)
    assert encoded.to_pylist() == package.encode(
        texts, add_bos=add_bos, add_eos=add_eos
    )
    assert model.decode(encoded).to_pylist() == [
        package.decode(ids) for ids in encoded.to_pylist()
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.just(28705), max_size=8),
        min_size=1,
        max_size=4,
    )
)
def test_decode_matches_reference_for_arbitrary_ids(model, package, id_lists):
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [package.decode(ids) for ids in id_lists]


def test_control_token_splits_multibyte_character(model, package):
    ids = [
        package.piece_to_id("<0xC3>"),
        package.eos_id(),
        package.piece_to_id("<0xA9>"),
    ]
    assert model.decode(pa.array([ids, ids[::2]])).to_pylist() == [
        package.decode(ids),
        "é",
    ]


def test_encodes_very_long_words(model, package):
    texts = [
        "a" * 100_001,
        " " * 50_003 + "x",
        "".join(generate_text(0, 20_000).split()),
        "short",
    ]
    assert model.encode(pa.array(texts)).to_pylist() == package.encode(texts)


def test_heap_based_merge_matches_round_based_merge(model, monkeypatch):
    texts = pa.array([generate_text(0, 500), *filter(None, EDGE_CASE_TEXTS)])
    round_based_ids = model.encode(texts)
    monkeypatch.setattr(sentence_pieces, "MAX_ROUND_SYMBOLS", 0)
    assert model.encode(texts) == round_based_ids


def test_handles_edge_case_rows(spark, model, package):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (50, generate_text(0, 100_000)),
    ]
    id_lists = package.encode([text or "" for _, text in rows], add_eos=True)
    expected = [(row[0], ids, package.decode(ids)) for row, ids in zip(rows, id_lists)]
    docs_df = documents(spark, rows)
    encoded_df = docs_df.select("doc_id", encode("text", model).alias("ids"))
    assert_rows(encoded_df.withColumn("text", decode("ids", model)), expected)
    round_trip_df = docs_df.withColumn("both", round_trip("text", model))
    assert_rows(round_trip_df.select("doc_id", "both.*"), expected)


def test_handles_invalid_utf8_and_token_ids(spark, model, package):
    # Synthetic inputs: an invalid UTF-8 string and out-of-vocabulary token IDs.
    invalid_utf8_ids = encode(F.lit(b"a\xffb").cast("string"), model, end=False)
    invalid_id_lists = F.explode(F.array(F.lit([-1, 32_000, None]), F.lit(None)))
    df = spark.range(1).select(
        invalid_id_lists.alias("ids"), invalid_utf8_ids.alias("found")
    )
    expected_ids = package.encode("a\ufffdb")
    expected = [(package.decode([0, 0, 0]), expected_ids), ("", expected_ids)]
    assert_rows(df.select(decode("ids", model), "found"), expected)
