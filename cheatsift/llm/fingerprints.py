"""Document fingerprinting based on locally consistent parsing.

A text's bytes are grouped into phrases, which are merged level by level into a single root. Each
phrase is identified by a hash of its children's hashes. Phrase boundaries are chosen by
Cole-Vishkin deterministic coin tossing, which depends only on a few neighbouring hashes. The
interior of a shared passage therefore parses identically at every level, regardless of its offset.

The column functions are row-wise and need no shuffle. IDs, duplicate rows and other columns
therefore have no effect, and empty input produces empty output.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cheatsift.llm.arrays import (
    changes,
    to_list_array,
    odd_multipliers,
    concat_ranges,
    mix64,
    texts_to_bytes,
)
from cheatsift.llm.batches import streaming_udf, to_struct_array, summary_udf
from cheatsift.llm.corpus import text_or_empty

# Each input byte expands to an 8-byte hash, and a batch's hashes should fit in the CPU cache.
_BATCH_BYTES = 2**18
# Four rounds reduce 64-bit hashes to 128, 14, 8 and finally 6 colours.
_COIN_TOSS_ROUNDS = 4
# With six colours, a phrase has at most twelve children.
_PART_WEIGHTS = odd_multipliers(16)
_BYTE_HASHES = mix64(odd_multipliers(256))


class _Phrases(NamedTuple):
    """Phrase hashes (``names``) and their byte offsets within a batch."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def where(self, indexer: np.ndarray) -> "_Phrases":
        return _Phrases(*(column[indexer] for column in self))

    def joined(
        self, group_starts: np.ndarray, sizes: np.ndarray, hashes: np.ndarray
    ) -> "_Phrases":
        return _Phrases(
            hashes, self.starts[group_starts], self.ends[group_starts + sizes - 1]
        )


def fingerprint(
    text: Column | str, n_signatures: int = 64, min_bytes: int = 12
) -> Column:
    """Fingerprint a full text of any length as ``<root>:<signature>-<signature>-...``.

    The root is a hash of the whole text, so fingerprints are equal if and only if the texts are,
    barring hash collisions. The signatures are the ``n_signatures`` smallest 32-bit hashes among
    the root and the phrases of at least ``min_bytes``. Null text is treated as empty.
    """
    batch_fn = partial(_fingerprint_batch, n_signatures, min_bytes)
    return summary_udf(batch_fn, "string", _BATCH_BYTES)(text_or_empty(text))


def estimate_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    Returns 1 for identical texts, about 1/3 if they overlap by half, and about 0 if unrelated.
    """
    left, right = (
        F.split(F.substring_index(column, ":", -1), "-") for column in (first, second)
    )
    sample_size = F.greatest(F.size(left), F.size(right))
    union_sample = F.slice(F.sort_array(F.array_union(left, right)), 1, sample_size)
    return (
        F.size(F.array_intersect(F.array_intersect(left, right), union_sample))
        / sample_size
    )


def extract_phrases(text: Column | str, min_bytes: int = 64) -> Column:
    """Extract the root and all phrases of at least ``min_bytes``, for locating shared passages.

    Each phrase is a struct of its hash (``name``) and its ``start`` and ``end`` UTF-8 byte offsets.
    """
    return_type = "array<struct<name: bigint, start: bigint, end: bigint>>"
    return streaming_udf(
        partial(_extract_phrases_batch, min_bytes), return_type, _BATCH_BYTES
    )(text_or_empty(text))


def _fingerprint_batch(n_signatures: int, min_bytes: int, texts: pa.Array) -> pa.Array:
    phrases, text_ids, offsets = _find_long_phrases(texts, min_bytes)
    is_root = phrases.ends - phrases.starts == np.diff(offsets)[text_ids]
    roots = np.zeros(len(texts), np.uint64)
    roots[text_ids[is_root]] = phrases.names[is_root]

    signatures = np.sort(text_ids << 32 | phrases.names.astype(np.uint32))
    signatures = signatures[changes(signatures)]
    bounds = np.searchsorted(signatures, np.arange(1, len(texts)) << 32)
    signatures_by_text = np.split(signatures.astype(">u4"), bounds)
    sketches = (
        hashes[:n_signatures].tobytes().hex("-", 4) for hashes in signatures_by_text
    )
    return pa.array([f"{root:016x}:{sketch}" for root, sketch in zip(roots, sketches)])


def _extract_phrases_batch(min_bytes: int, texts: pa.Array) -> pa.Array:
    phrases, text_ids, offsets = _find_long_phrases(texts, min_bytes)
    order = np.argsort(phrases.starts, kind="stable")
    (hashes, starts, ends), base_offsets = (
        phrases.where(order),
        offsets[text_ids[order]],
    )
    entries = to_struct_array(
        name=hashes.view(np.int64), start=starts - base_offsets, end=ends - base_offsets
    )
    return to_list_array(entries, np.searchsorted(starts, offsets))


def _find_long_phrases(
    texts: pa.Array, min_bytes: int
) -> tuple[_Phrases, np.ndarray, np.ndarray]:
    """Return the roots and long phrases of all levels, their text indexes, and the text offsets."""
    data, offsets = texts_to_bytes(texts)
    phrases = _Phrases(*map(np.concatenate, zip(*_parse(data, offsets, min_bytes))))
    return phrases, np.searchsorted(offsets, phrases.starts, "right") - 1, offsets


def _parse(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> Iterator[_Phrases]:
    """Yield each level's roots and long phrases. ``is_first`` marks each text's first phrase."""
    positions = np.arange(len(data) + 1, dtype=np.int32)
    level = _Phrases(_BYTE_HASHES[data], positions[:-1], positions[1:])
    is_first = np.zeros(len(data), bool)
    is_first[offsets[offsets < len(data)]] = True
    while True:
        level, is_first = _merge_runs(level, is_first)
        level, is_first = _merge_at_landmarks(level, is_first)
        is_root = is_first & np.roll(is_first, -1)
        yield level.where(
            np.flatnonzero(is_root | (level.ends - level.starts >= min_bytes))
        )
        if is_root.all():
            return
        if is_root.any():
            level = level.where(~is_root)
            is_first = is_first[~is_root]


def _merge_runs(level: _Phrases, is_first: np.ndarray) -> tuple[_Phrases, np.ndarray]:
    """Merge each run of equal hashes into one phrase so that adjacent phrases always differ."""
    group_starts = np.flatnonzero(is_first | changes(level.names))
    sizes = np.diff(group_starts, append=len(is_first))
    hashes = level.names[group_starts]
    runs = np.flatnonzero(sizes > 1)
    hashes[runs] = mix64(hashes[runs] + sizes[runs].view(np.uint64))
    return level.joined(group_starts, sizes, hashes), is_first[group_starts]


def _merge_at_landmarks(
    level: _Phrases, is_first: np.ndarray
) -> tuple[_Phrases, np.ndarray]:
    """Start a phrase at each local colour minimum, unless that creates a single-child phrase."""
    colours = level.names
    for _ in range(_COIN_TOSS_ROUNDS):
        colours = _deterministic_coin_toss(colours, is_first)
    is_landmark = (colours < np.roll(colours, 1)) & (colours < np.roll(colours, -1))
    group_starts = np.flatnonzero(
        is_first | (is_landmark & ~np.roll(is_first, 1) & ~np.roll(is_first, -1))
    )
    sizes = np.diff(group_starts, append=len(is_first))
    prefix_sums = np.cumsum(level.names * _PART_WEIGHTS[concat_ranges(0, sizes)])[
        group_starts + sizes - 1
    ]
    hashes = mix64(np.diff(prefix_sums, prepend=np.uint64(0)))
    return level.joined(group_starts, sizes, hashes), is_first[group_starts]


def _deterministic_coin_toss(colours: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Recolour using the index and value of the lowest bit that differs from the left neighbour."""
    diff_bits = colours ^ np.roll(colours, 1)
    diff_bits[is_first] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + (colours & lowest_bit != 0)
