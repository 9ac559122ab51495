"""Word n-gram hashing, MinHash LSH banding and exact Jaccard similarity."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cheatsift.llm.arrays import (
    changes,
    odd_multipliers,
    lengths_to_offsets,
    sequence_ids,
    concat_ranges,
    mix64,
)
from cheatsift.llm.words import Words, window_hashes

_COLUMN_CHUNK_SIZE = 4096


class Banding(NamedTuple):
    """LSH parameters: candidate pairs match on all ``n_rows`` MinHash values of any one band."""

    n_bands: int
    n_rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.n_rows) ** self.n_bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Choose the longest, and thus most selective, bands that reach ``recall`` at the threshold."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")
    for n_rows in range(max_hashes, 0, -1):
        for n_bands in range(1, max_hashes // n_rows + 1):
            if Banding(n_bands, n_rows).recall(threshold) >= recall:
                return Banding(n_bands, n_rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}."
    )


def ngram_hashes(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes and per-text offsets. Short texts are padded to one n-gram."""
    words = Words(pc.ascii_lower(texts))
    lengths = np.maximum(words.counts, n_words)
    offsets = lengths_to_offsets(lengths)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    ngram_counts = lengths - n_words + 1
    return window_hashes(padded, n_words)[
        concat_ranges(offsets[:-1], ngram_counts)
    ], lengths_to_offsets(ngram_counts)


def band_hashes(
    ngrams: np.ndarray, offsets: np.ndarray, banding: Banding
) -> np.ndarray:
    """Return one row per text with one hash per LSH band. Different bands never share a hash."""
    values = ngrams.astype(np.uint32)
    permuted = np.empty_like(values)
    multipliers = odd_multipliers(math.prod(banding)).astype(np.uint32).reshape(banding)
    bands = np.empty((len(offsets) - 1, banding.n_bands), np.uint64)
    for band, band_multipliers in enumerate(multipliers):
        band_hash = np.full(len(bands), band << 32, np.uint64)
        for multiplier in band_multipliers:
            np.multiply(values, multiplier, out=permuted)
            band_hash = mix64(band_hash + np.minimum.reduceat(permuted, offsets[:-1]))
        bands[:, band] = band_hash
    return bands


def _deduplicate_ngrams(
    ngrams: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (n-gram, text index) pairs as two arrays, sorted by n-gram."""
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    text_indices = sequence_ids(np.diff(offsets))[order]
    distinct_mask = changes(ngrams, text_indices)
    return ngrams[distinct_mask], text_indices[distinct_mask]


def majority_ngrams(ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the n-grams that occur in more than half of the texts."""
    values, doc_frequencies = np.unique_counts(_deduplicate_ngrams(ngrams, offsets)[0])
    return values[2 * doc_frequencies > len(offsets) - 1]


def jaccard_matrix(ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity of n-gram sets. The diagonal is not meaningful."""
    n_texts = len(offsets) - 1
    ngrams, text_indices = _deduplicate_ngrams(ngrams, offsets)
    set_sizes = np.bincount(text_indices, minlength=n_texts)

    is_run_start = changes(ngrams)
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    column_indices = np.cumsum(is_run_start[is_shared]) - 1
    text_indices = text_indices[is_shared]
    n_columns = np.count_nonzero(is_run_start & is_shared)
    intersection_sizes = np.zeros((n_texts, n_texts))
    for start in range(0, n_columns, _COLUMN_CHUNK_SIZE):
        width = min(_COLUMN_CHUNK_SIZE, n_columns - start)
        entries = slice(*np.searchsorted(column_indices, [start, start + width]))
        incidence = np.zeros((n_texts, width), np.float32)
        incidence[text_indices[entries], column_indices[entries] - start] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes / (set_sizes[:, None] + set_sizes - intersection_sizes)
