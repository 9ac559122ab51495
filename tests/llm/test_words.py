"""Tests for word tokenization and hashing over batches of texts."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from cheatsift.llm.batches import small_batches
from cheatsift.llm.words import Words, window_hashes
from tests.llm.brute_force import sliding_windows, split_words

TEXTS = st.lists(st.text("aaaaaab\x00é漢 \t\n\x0b\x1c\u00a0", max_size=60), max_size=6)


@given(TEXTS, st.integers(1, 3))
def test_window_hashes_match_if_and_only_if_words_match(texts, n_words):
    words = Words(pa.array(["skipped", *texts])[1:])
    hashes = window_hashes(words.hashes(), n_words)[
        words.window_starts(n_words)
    ].tolist()
    windows = [
        window
        for text in texts
        for window in sliding_windows(split_words(text), n_words)
    ]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte_and_position():
    variants = ["x" * pos + "y" + "x" * (99 - pos) for pos in range(100)]
    assert len(set(Words(pa.array(variants)).hashes())) == 100


def test_splits_batches_by_byte_size_without_data_loss():
    texts = pa.array(["x" * 10] * 50 + ["y" * 1000] + ["z"] * 3)
    batches = list(small_batches(texts, 100))
    assert pa.concat_arrays(batches) == texts
    assert all(batch.nbytes <= 100 or len(batch) == 1 for batch in batches)
