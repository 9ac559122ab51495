"""Whitespace tokenization of text batches, with 64-bit hashes of words and word n-grams."""

import numpy as np
import pyarrow as pa

from cheatsift.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    sequence_ids,
    concat_ranges,
    mix64,
    texts_to_bytes,
)

_LIMB_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


class Words:
    """The whitespace-delimited words of a batch of texts, indexed sequentially.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owner[i]``. Text ``t`` starts at
    word ``offsets[t]`` and byte ``byte_offsets[t]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_offsets = texts_to_bytes(texts)
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = self.in_word[1:] != self.in_word[:-1]
        is_boundary[self.byte_offsets] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & self.in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & self.in_word) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)
        self.owner = sequence_ids(self.counts)

    def hashes(self) -> np.ndarray:
        """Return one hash per word, computed over all of its bytes in 8-byte limbs."""
        lengths = self.ends - self.starts
        n_limbs = (lengths + 7) >> 3
        limb_offsets = 8 * concat_ranges(0, n_limbs)
        remaining = np.repeat(lengths, n_limbs) - limb_offsets
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        limb_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        limbs = limb_view[np.repeat(self.starts, n_limbs) + limb_offsets]
        limbs &= _LIMB_MASKS[np.minimum(remaining, 8)]
        limbs = mix64(mix64(limbs) + remaining.view(np.uint64))
        return np.add.reduceat(limbs, lengths_to_offsets(n_limbs)[:-1])

    def window_starts(self, n_words: int) -> np.ndarray:
        """Return the first word index of every n-gram that does not cross a text boundary."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - n_words + 1, 0)
        )


def window_hashes(word_hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Hash every full sliding window of ``n_words`` consecutive words."""
    n_windows = max(len(word_hashes) - n_words + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for shift in range(n_words):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[shift : shift + n_windows]
    return mix64(hashes)
