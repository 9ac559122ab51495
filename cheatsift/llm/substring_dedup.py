"""Exact substring deduplication using Aho-Corasick automata built from repeated passages.

A single automaton of all repeated passages would grow with the corpus, and scanning every document
against every partition of it would be quadratic. Instead, documents are split into shards of a few
megabytes, and each shard builds automata for only the passages it may contain:

1. Each sliding window of words has an anchor: the minimum hash of its shorter n-grams. Adjacent
   windows usually share an anchor, so comparing anchors across shards prunes most windows cheaply.
2. Each shard emits its remaining windows, deduplicated. A window is confirmed as repeated if it
   occurs earlier in another shard, or more than once in the same shard.
3. Confirmed windows that always occur consecutively are merged into passages. Their text is
   extracted from the earlier occurrence and sent to the shard that emitted them.
4. Each shard compiles its passages into automata and scans all its documents. Matching uses the
   actual words, so a hash collision alone never removes text.

The texts are shuffled once, and all four steps reuse that shuffle. With very many shards, anchors
and windows are compared hierarchically in shard groups, and each group forwards only its first
occurrence to the next level. This keeps a corpus-wide passage from becoming a hot key.
"""

import hashlib
import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cheatsift.llm.arrays import (
    changes,
    count_per_sequence,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    texts_from_bytes,
)
from cheatsift.llm.batches import small_batches, to_struct_array
from cheatsift.llm.corpus import text_or_empty
from cheatsift.llm.words import Words, window_hashes
from cheatsift.runtime import shuffle_partitions, union_all

SHARD_BYTES = 2 * 2**20
# A shard group contains 2**CIRCLE_BITS shards or subgroups, which bounds its rows per key.
CIRCLE_BITS = 16
# An automaton uses about 50 bytes of memory per byte of passage text.
AUTOMATON_BYTES = 2**20
ANCHOR_WORDS = 8
# Automata are traversed recursively, so a very long passage would overflow the stack. Cap passages
# at PASSAGE_WINDOWS windows, and replace words over MAX_WORD_BYTES with their SHA-256 digest.
PASSAGE_WINDOWS = 256
MAX_WORD_BYTES = 128

_ROW_BYTES = 16
_CHECKSUM_BITS = 32
# A global position (``place``) packs the word index into this many low bits and the shard id above.
_WORD_BITS = 32
_WORD_MASK = 2**_WORD_BITS - 1

_RESULT = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>, text string"
)


def remove_repeated_passages(docs: DataFrame, n_words: int = 20) -> DataFrame:
    """Remove passages that already occur earlier in the corpus.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans and the remaining ``text``
    for each input row.

    A word is removed if it is in a window of ``n_words`` words that also starts earlier, either in
    a document with a smaller id or in the same text. Words are compared verbatim, always against
    the original input. Spans are zero-based, end-exclusive word ranges. Whitespace outside them is
    preserved.

    Null text is treated as empty, and texts are never truncated. Rows with the same id and text
    count as one document and get the same result. Null ids sort last. Different texts with the same
    id, including null, are ordered by the CRC-32 of the space-joined id and text, then by text.
    Other columns are ignored, and empty input produces empty output.
    """
    if n_words < 2:
        raise ValueError("A window needs at least two words.")
    shards, n_shards = _group_by_shard(docs)
    shared_anchors = _find_shared_anchors(shards, n_shards, n_words)
    windows = shards.cogroup(shared_anchors.groupBy("shard")).applyInArrow(
        lambda rows, anchors: _Shard(rows, n_words).candidate_windows(anchors),
        "window bigint, rank bigint, place bigint, opens boolean, repeated boolean",
    )
    passages = shards.cogroup(
        _confirm_repeated_windows(windows, n_shards).groupBy("shard")
    ).applyInArrow(
        lambda rows, confirmed_windows: _Shard(rows, n_words).cut_passages(
            confirmed_windows
        ),
        "shard bigint, origin bigint, passage binary",
    )
    return shards.cogroup(passages.groupBy("shard")).applyInArrow(
        lambda rows, passages: _Shard(rows, n_words).without(passages), _RESULT
    )


def _group_by_shard(docs: DataFrame) -> tuple[GroupedData, int]:
    """Return the rows grouped by shard, and the number of shards.

    Each shard covers a checksum range, so texts with the same id are spread across all shards and
    their order does not depend on the shard count.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    n_shards = max(
        math.ceil(n_bytes / SHARD_BYTES), 4 * shuffle_partitions(docs.sparkSession)
    )
    texts = texts.withColumn("checksum", F.crc32(F.concat_ws(" ", "doc_id", "text")))
    shard = F.shiftright(F.col("checksum") * n_shards, _CHECKSUM_BITS)
    return texts.withColumn("shard", shard).groupBy("shard"), n_shards


def _shard_group_keys(shard: Column, n_shards: int) -> Iterator[Column]:
    """Yield a shard's group key at each level, finest first, excluding the global level."""
    n_bits = CIRCLE_BITS
    while 2**n_bits < n_shards:
        yield F.shiftright(shard, n_bits)
        n_bits += CIRCLE_BITS


def _find_shared_anchors(shards: GroupedData, n_shards: int, n_words: int) -> DataFrame:
    """Return each shard's anchors that also occur in another shard, at most once per group level."""
    anchors = shards.applyInArrow(
        lambda rows: _Shard(rows, n_words).distinct_anchors(),
        "shard bigint, anchor bigint",
    )

    def add_anchor_stats(anchors: DataFrame, *group_keys: Column) -> DataFrame:
        window_spec = Window.partitionBy("anchor", *group_keys)
        stats = {
            "n": F.count("*").over(window_spec),
            "first": F.min("shard").over(window_spec),
        }
        return anchors.withColumns(stats)

    levels = []
    for group_key in _shard_group_keys(F.col("shard"), n_shards):
        levels.append(add_anchor_stats(anchors, group_key))
        anchors = levels[-1].where(F.col("shard") == F.col("first"))
    return (
        union_all([*levels, add_anchor_stats(anchors)])
        .where(F.col("n") > 1)
        .select("shard", "anchor")
    )


def _confirm_repeated_windows(windows: DataFrame, n_shards: int) -> DataFrame:
    """Return repeated windows with their source position (``origin``) and source ``shard``.

    The origin is the nearest preceding candidate in the smallest shard group that has one, rather
    than the earliest overall. A shard therefore serves each window only a few times, even if every
    other shard contains it.
    """

    def get_previous_position(*group_keys: Column) -> Column:
        return F.lag("place").over(
            Window.partitionBy("window", *group_keys).orderBy("rank", "place")
        )

    levels = []
    for group_key in _shard_group_keys(F.shiftright("place", _WORD_BITS), n_shards):
        levels.append(windows.withColumn("origin", get_previous_position(group_key)))
        windows = levels[-1].where(F.col("origin").isNull())
    origin = F.coalesce(
        get_previous_position(), F.when(F.col("repeated"), F.col("place"))
    )
    levels.append(windows.withColumn("origin", origin))
    repeated_windows = (
        union_all(levels).select("place", "opens", "origin").dropna(subset="origin")
    )
    return repeated_windows.withColumn("shard", F.shiftright("origin", _WORD_BITS))


class _Shard:
    """Holds one shard's distinct documents in corpus order and runs the per-shard steps."""

    def __init__(self, rows: pa.Table, n_words: int) -> None:
        rows = rows.sort_by(
            [(name, "ascending") for name in ("doc_id", "checksum", "text")]
        )
        texts = rows["text"].combine_chunks()
        ranks = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        is_distinct = changes(ranks)
        is_distinct[1:] |= pc.not_equal(texts[1:], texts[:-1]).to_numpy(
            zero_copy_only=False
        )

        self.number = rows["shard"][0].as_py()
        self.n_words = n_words
        self.row_ids = rows["doc_id"]
        self.document_of_row = np.cumsum(is_distinct) - 1
        self.ranks = ranks[is_distinct]
        self.words = Words(texts.filter(is_distinct))

    def distinct_anchors(self) -> pa.Table:
        anchors = self._anchors(self.words.hashes())[
            self.words.window_starts(self.n_words)
        ]
        anchors = np.sort(anchors[changes(anchors)])
        anchors = anchors[changes(anchors)]
        return pa.table(
            {"shard": np.full(len(anchors), self.number), "anchor": anchors}
        )

    def candidate_windows(self, shared_anchors: pa.Table) -> pa.Table:
        """Return the first occurrence of each window that repeats locally or has a shared anchor.

        A window starts a new passage (``opens``) unless it and its predecessor only occur together.
        Any occurrence of a passage's window in this shard is therefore part of the full passage.
        """
        hashes = self.words.hashes()
        starts = self.words.window_starts(self.n_words)
        windows, first_idx, inverse, counts = np.unique_all(
            window_hashes(hashes, self.n_words)[starts]
        )
        prev_window = np.where(
            np.roll(starts, 1) == starts - 1, np.roll(inverse, 1), -1
        )
        starts_passage = (prev_window[first_idx] < 0) | (
            counts[prev_window[first_idx]] != counts
        )
        starts_passage[inverse[prev_window != prev_window[first_idx][inverse]]] = True

        first_starts = starts[first_idx]
        is_shared = pc.is_in(
            self._anchors(hashes)[first_starts],
            shared_anchors["anchor"].combine_chunks(),
        )
        columns = {
            "window": windows.view(np.int64),
            "rank": self.ranks[self.words.owner[first_starts]],
            "place": self._places(first_starts),
            "opens": starts_passage,
            "repeated": counts > 1,
        }
        return pa.table(columns).filter(pc.or_(is_shared, counts > 1))

    def cut_passages(self, windows: pa.Table) -> pa.Table:
        """Merge confirmed windows originating in this shard into passages and extract their text."""
        windows = windows.sort_by("place")
        positions, origins, starts_passage = (
            windows[name].to_numpy() for name in ("place", "origin", "opens")
        )
        indices = np.arange(len(positions))
        starts_passage = starts_passage | changes(
            positions - indices, origins - indices, positions // PASSAGE_WINDOWS
        )
        start_rows = np.flatnonzero(starts_passage)
        start_words = origins[start_rows] & _WORD_MASK
        end_words = (
            start_words + np.diff(start_rows, append=len(positions)) + self.n_words - 1
        )
        joined, space_offsets = self._spaced()
        texts = [
            joined[start : end + 1]
            for start, end in zip(space_offsets[start_words], space_offsets[end_words])
        ]
        return pa.table(
            {
                "shard": positions[start_rows] >> _WORD_BITS,
                "origin": origins[start_rows],
                "passage": pa.array(texts, pa.binary()),
            }
        )

    def without(self, passages: pa.Table) -> pa.Table:
        """Remove all occurrences of ``passages`` from the shard's rows, except at their origins."""
        words = self.words
        is_removed = np.zeros(len(words.starts), bool)
        for start, end in self._later_occurrences(passages):
            is_removed[start:end] = True

        bounds = np.append(
            np.flatnonzero(changes(is_removed, words.owner)), len(is_removed)
        )
        starts = bounds[:-1][is_removed[bounds[:-1]]]
        ends = bounds[1:][is_removed[bounds[:-1]]]
        doc_offsets = words.offsets[words.owner[starts]]
        spans = to_struct_array(start=starts - doc_offsets, end=ends - doc_offsets)
        removed_bytes = concat_ranges(
            words.starts[starts], words.ends[ends - 1] - words.starts[starts]
        )
        offsets = words.byte_offsets - np.searchsorted(
            removed_bytes, words.byte_offsets
        )
        columns = {
            "n_words": words.counts,
            "n_removed": count_per_sequence(is_removed, words.offsets),
            "removed": to_list_array(spans, np.searchsorted(starts, words.offsets)),
            "text": texts_from_bytes(np.delete(words.data, removed_bytes), offsets),
        }
        return (
            pa.table(columns)
            .take(self.document_of_row)
            .add_column(0, "doc_id", self.row_ids)
        )

    def _later_occurrences(self, passages: pa.Table) -> Iterator[tuple[int, int]]:
        """Yield the end-exclusive word range of every match other than its passage's origin."""
        joined, space_offsets = self._spaced()
        text = joined.decode("latin-1")
        doc_indices = self.words.owner
        for batch in filter(len, small_batches(passages, AUTOMATON_BYTES)):
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for passage_idx, passage in enumerate(batch["passage"].to_pylist()):
                automaton.add_word(passage.decode("latin-1"), passage_idx)
            automaton.make_automaton()
            last_byte, passage_idx = np.fromiter(automaton.iter(text), (np.int64, 2)).T
            n_bytes = pc.binary_length(batch["passage"]).to_numpy()[passage_idx]
            starts, ends = np.searchsorted(
                space_offsets, [last_byte - n_bytes + 1, last_byte]
            )
            is_duplicate = (
                self._places(starts) != batch["origin"].to_numpy()[passage_idx]
            )
            is_duplicate &= doc_indices[starts] == doc_indices[ends - 1]
            yield from zip(starts[is_duplicate].tolist(), ends[is_duplicate].tolist())

    def _places(self, word_indices: np.ndarray) -> np.ndarray:
        return (self.number << _WORD_BITS) + word_indices

    def _anchors(self, word_hashes: np.ndarray) -> np.ndarray:
        """Compute the anchor (minimum n-gram hash) of the window starting at each word."""
        anchor_words = min(ANCHOR_WORDS, self.n_words)
        min_hashes = window_hashes(word_hashes, anchor_words).view(np.int64)
        for _ in range(self.n_words - anchor_words):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        return min_hashes

    def _spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words separated and surrounded by single spaces, and those spaces' offsets."""
        words = self.words
        data = words.data.copy()
        keep_mask = words.in_word.copy()
        lengths = words.ends - words.starts
        for word_idx in np.flatnonzero(lengths > MAX_WORD_BYTES):
            start = words.starts[word_idx]
            end = words.ends[word_idx]
            # 0xFF never occurs in UTF-8, so the prefixed digest cannot collide with a real word.
            digest = b"\xff" + hashlib.sha256(data[start:end]).hexdigest().encode()
            data[start : start + len(digest)] = np.frombuffer(digest, np.uint8)
            keep_mask[start + len(digest) : end], lengths[word_idx] = False, len(digest)

        space_offsets = lengths_to_offsets(lengths + 1)
        in_word = np.ones(space_offsets[-1] + 1, bool)
        in_word[space_offsets] = False
        joined = np.full(len(in_word), ord(" "), np.uint8)
        joined[in_word] = data[keep_mask]
        return joined.tobytes(), space_offsets
