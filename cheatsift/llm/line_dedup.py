"""Remove boilerplate by deduplicating lines that occur in many documents.

Only line hashes are sorted. They are range-partitioned by hash and document, which spreads a hot
key over many tasks, and sorted by hash, document and position. Each task streams its partition,
keeping a line in the first document for its hash and dropping it from the others. The result is
one compressed bitmap per document, which is applied to the texts in a separate step.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cheatsift.llm.arrays import changes, concat_ranges
from cheatsift.llm.batches import (
    small_batches,
    streaming_udf,
    to_struct_array,
    summary_udf,
)
from cheatsift.llm.corpus import text_or_empty, with_row_struct
from cheatsift.runtime import materialize

# The high and low 64 bits of a normalized line's 128-bit hash.
LineHash = tuple[int, int]

_LINE_LOCATION_SCHEMA = "doc_id bigint, text_hash bigint, position bigint"
_DEDUP_RESULT_TYPE = "struct<n_lines: bigint, n_dropped: bigint, text: string>"


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``keep_bitmap`` for each document with lines to drop.

    Texts are split on LF. Lines are normalized by trimming ASCII whitespace and lowercasing A-Z.
    If a normalized line has at least ``min_chars`` code points and occurs under at least
    ``min_docs`` distinct ids, only its occurrences under the largest id are kept.

    Each bitmap is zlib-compressed and has one bit per line, set if the line is kept. It ends at the
    byte containing the last dropped line. ``text_hash`` identifies the text it applies to.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), _text_hash(), text_or_empty("text")
    )
    lines = texts.where(F.col("doc_id").isNotNull()).mapInArrow(
        partial(_hash_lines, min_chars),
        f"high bigint, low bigint, {_LINE_LOCATION_SCHEMA}",
    )
    order = ["high", "low", F.desc("doc_id")]
    # Range boundaries are sampled, so materialize to give both passes the same partitions.
    lines = materialize(
        lines.repartitionByRange(*order).sortWithinPartitions(*order, "position")
    )
    find_duplicates = partial(
        _later_occurrences, min_docs, _resolve_boundary_owners(lines, min_docs)
    )
    positions = F.collect_list("position").alias("positions")
    dropped = (
        lines.mapInArrow(find_duplicates, _LINE_LOCATION_SCHEMA)
        .groupBy("doc_id", "text_hash")
        .agg(positions)
    )
    bitmap = summary_udf(_bitmaps_from_dropped, "binary")("positions")
    return dropped.select("doc_id", "text_hash", bitmap.alias("keep_bitmap"))


def deduplicate_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Deduplicate lines across documents, as described in ``build_keep_bitmaps``.

    Returns ``doc_id``, ``n_lines``, ``n_dropped``, the remaining ``text`` and the original ``row``
    for each input row.

    A null or empty text counts as one empty line, and texts are never truncated. Rows with the same
    id count as one document, but all are returned. Rows with a null id are excluded from
    deduplication and keep their lines. Other columns are preserved in ``row`` regardless of name.
    Empty input produces an empty result.
    """
    bitmaps = materialize(build_keep_bitmaps(docs, min_chars, min_docs))
    rows = with_row_struct(docs, "doc_id", _text_hash())
    rows = rows.join(bitmaps, ["doc_id", "text_hash"], "left")
    text_with_bitmap = F.struct(text_or_empty("row.text").alias("text"), "keep_bitmap")
    deduped = streaming_udf(_apply_bitmaps, _DEDUP_RESULT_TYPE)(text_with_bitmap)
    return rows.select("doc_id", deduped.alias("kept"), "row").select(
        "doc_id", "kept.*", "row"
    )


def drop_shared_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Apply ``deduplicate_lines`` to ``docs``, updating any ``n_chars`` column for changed rows."""
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    row = F.when(F.col("n_dropped") > 0, updated_row).otherwise(F.col("row"))
    return (
        deduplicate_lines(docs, min_chars, min_docs)
        .select(row.alias("row"))
        .select("row.*")
    )


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _hash_lines(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the hash and location of each normalized line of at least ``min_chars`` code points."""
    for docs in chain.from_iterable(map(small_batches, batches)):
        doc_ids, text_hashes, texts = docs.columns
        lines = pc.split_pattern(texts, "\n")
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        length_mask = pc.utf8_length(keys).to_numpy() >= min_chars
        keys = keys.filter(length_mask).cast(pa.binary()).to_pylist()
        hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), np.int64)
        doc_indices = pc.list_parent_indices(lines).filter(length_mask)
        yield pa.record_batch(
            {
                "high": hashes[0::2],
                "low": hashes[1::2],
                "doc_id": doc_ids.take(doc_indices),
                "text_hash": text_hashes.take(doc_indices),
                "position": concat_ranges(0, lines.value_lengths().to_numpy())[
                    length_mask
                ],
            }
        )


class _HashRuns:
    """Runs of equal hashes in a sorted batch, with each run's first document and document count."""

    def __init__(self, lines: pa.RecordBatch) -> None:
        self.high, self.low, self.doc_ids = (
            column.to_numpy() for column in lines.columns[:3]
        )
        is_run_start = changes(self.high, self.low)
        self.starts = np.flatnonzero(is_run_start)
        self.of_line = np.cumsum(is_run_start) - 1
        self.first_doc = self.doc_ids[self.starts]
        self.n_docs = np.add.reduceat(
            is_run_start | changes(self.doc_ids), self.starts, dtype=np.int64
        )

    def hash_of(self, run: int) -> LineHash:
        return int(self.high[self.starts[run]]), int(self.low[self.starts[run]])


def _resolve_boundary_owners(lines: DataFrame, min_docs: int) -> dict[LineHash, int]:
    """Map each frequent line that may span partitions to the id of the document that keeps it.

    At most two runs per partition are collected to the driver.
    """
    runs_by_hash = defaultdict(list)
    schema = "high bigint, low bigint, first_doc bigint, n_docs bigint"
    for run in lines.mapInArrow(_get_boundary_runs, schema).collect():
        runs_by_hash[run.high, run.low].append(run)
    return {
        line_hash: max(run.first_doc for run in runs)
        for line_hash, runs in runs_by_hash.items()
        if sum(run.n_docs for run in runs) >= min_docs
    }


def _get_boundary_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the first and last hash runs of a partition."""
    boundary_runs: dict[LineHash, dict[str, int]] = {}
    last_seen = None
    for runs in map(_HashRuns, batches):
        if last_seen == (runs.hash_of(0), runs.first_doc[0]):
            runs.n_docs[0] -= 1
        for run in sorted({0, len(runs.starts) - 1}):
            high, low = line_hash = runs.hash_of(run)
            new_run = {
                "high": high,
                "low": low,
                "first_doc": runs.first_doc[run],
                "n_docs": 0,
            }
            boundary_runs.setdefault(line_hash, new_run)["n_docs"] += runs.n_docs[run]
        boundary_runs = {
            line_hash: boundary_runs[line_hash]
            for line_hash in (min(boundary_runs), max(boundary_runs))
        }
        last_seen = runs.hash_of(-1), runs.doc_ids[-1]
    if boundary_runs:
        yield pa.RecordBatch.from_pylist(list(boundary_runs.values()))


def _later_occurrences(
    min_docs: int, keepers: dict[LineHash, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the locations of the duplicate lines to drop in a partition.

    The last run of a batch may continue in the next one. It is buffered only while it has fewer
    than ``min_docs`` documents. After that, only the id of the document that keeps it is stored.
    """
    keepers, buffered = dict(keepers), []
    for batch in batches:
        lines = pa.concat_batches([*buffered, batch])
        runs = _HashRuns(lines)
        is_frequent = runs.n_docs >= min_docs
        owner_ids = runs.first_doc
        for run in (0, -1):
            if runs.hash_of(run) in keepers:
                is_frequent[run], owner_ids[run] = True, keepers[runs.hash_of(run)]
        if is_frequent[-1]:
            keepers[runs.hash_of(-1)] = owner_ids[-1]
        buffered = [] if is_frequent[-1] else [lines.slice(runs.starts[-1])]
        drop_mask = is_frequent[runs.of_line] & (
            runs.doc_ids != owner_ids[runs.of_line]
        )
        yield lines.filter(drop_mask).drop_columns(["high", "low"])


def _bitmaps_from_dropped(dropped: pa.Array) -> pa.Array:
    bitmaps = []
    for positions in dropped.to_pylist():
        keep_mask = np.ones(max(positions) // 8 * 8 + 8, bool)
        keep_mask[positions] = False
        bitmaps.append(zlib.compress(np.packbits(keep_mask)))
    return pa.array(bitmaps, pa.binary())


def _apply_bitmaps(rows: pa.StructArray) -> pa.Array:
    n_lines, n_dropped, texts = [], [], []
    for row in rows.to_pylist():
        lines = row["text"].split("\n")
        bitmap = zlib.decompress(row["keep_bitmap"]) if row["keep_bitmap"] else b""
        keep_mask = np.unpackbits(np.frombuffer(bitmap, np.uint8)).tolist()
        kept_lines = list(compress(lines, chain(keep_mask, repeat(True))))
        n_lines.append(len(lines))
        n_dropped.append(len(lines) - len(kept_lines))
        texts.append("\n".join(kept_lines))
    return to_struct_array(n_lines=n_lines, n_dropped=n_dropped, text=texts)
