"""Incrementally update token counts after edits, without re-encoding whole documents.

Each text is split at pre-token boundaries into short segments whose token counts sum to the total.
These are the leaves of a segment tree of character and token sums, stored alongside the text. An
edit uses the character sums to locate the affected leaves, re-encodes only those, and updates their
ancestors.

The column functions are row-wise and need no shuffle. Row ids, duplicate rows and other columns
therefore have no effect, and empty input produces empty output. ``apply_edit_log`` updates an
entire stored table from a table of edits.
"""

import base64
import math
import re
from collections.abc import Iterator
from itertools import chain, cycle, zip_longest

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cheatsift.llm.batches import small_batches, streaming_udf
from cheatsift.llm.corpus import text_or_empty
from cheatsift.runtime import broadcast_if_small, union_all

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Characters that end a pre-token regardless of wider context: non-whitespace before whitespace,
# and a letter or digit before punctuation.
_PRE_TOKEN_END_PATTERN = re.compile(r"\S(?=[ \t\r\n])|[^\W_](?=[,.;:!?、。，])")
# Detect whitespace pre-tokens long enough to risk a stack overflow in the tokenizer's regex engine.
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_CHARS = 10_000
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_WHITESPACE_PATTERN})({_WHITESPACE_PATTERN}{{{_LONG_WHITESPACE_CHARS},}})(?={_WHITESPACE_PATTERN}|\Z)"
)
# Edits may grow leaves to this multiple of their target length before they are split.
_MAX_STRETCH = 4

_TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"
_EDIT_TYPE = "struct<start: bigint, n_deleted: bigint, inserted: string>"

# A segment's code point count and token count.
Leaf = tuple[int, int]


class _SegmentTree:
    """Segment tree in heap layout: node 1 is the root, and node ``n`` sums nodes 2n and 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaves: list[Leaf]) -> "_SegmentTree":
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [(0, 0)] * width + leaves + [(0, 0)] * (width - len(leaves))
        chars, tokens = map(list, zip(*nodes))
        for node in range(width - 1, 0, -1):
            chars[node] = chars[2 * node] + chars[2 * node + 1]
            tokens[node] = tokens[2 * node] + tokens[2 * node + 1]
        return cls(chars, tokens)

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` (clamped to the text) and its start offset."""
        position = min(position, self.chars[1] - 1)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(self, nodes: range, leaves: list[Leaf]) -> "_SegmentTree":
        """Replace a range of leaf nodes with ``leaves``, rebuilding the tree if they do not fit."""
        if len(leaves) > len(nodes):
            old_nodes = list(zip(self.chars, self.tokens))
            leaves = (
                old_nodes[len(old_nodes) // 2 : nodes.start]
                + leaves
                + old_nodes[nodes.stop :]
            )
            return self.over([leaf for leaf in leaves if leaf != (0, 0)])
        for node, (n_chars, n_tokens) in zip_longest(nodes, leaves, fillvalue=(0, 0)):
            char_delta = n_chars - self.chars[node]
            token_delta = n_tokens - self.tokens[node]
            for height in range(node.bit_length()):
                self.chars[node >> height] += char_delta
                self.tokens[node >> height] += token_delta
        return self


class TokenCounter:
    """Counts tokens in segments of about ``leaf_chars``, using the ``.tiktoken`` ranks at ``path``."""

    def __init__(self, path: str, leaf_chars: int = 128) -> None:
        with open(path, "rb") as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        self._ranks, self.leaf_chars = ranks, leaf_chars
        self.encoding = self._encoding_with(PRE_TOKEN_PATTERN)

    def trees(self, texts: pa.Array) -> pa.Array:
        """Build a segment tree for each text."""
        leaves_per_text = (
            list(self._leaves(text, self.leaf_chars)) for text in texts.to_pylist()
        )
        return pa.array([vars(_SegmentTree.over(leaves)) for leaves in leaves_per_text])

    def edited(self, rows: pa.Array) -> pa.Array:
        """Apply each row's ``edits`` to its ``text`` and ``tree``."""
        return pa.array([self._edit(**row) for row in rows.to_pylist()])

    def followed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield updated documents from a stream where each document precedes its ``edit`` rows."""
        current_docs: list[dict] = []
        for batch in chain.from_iterable(map(small_batches, batches)):
            finished_docs = []
            schema = batch.drop_columns("edit").schema
            for row in batch.to_pylist():
                if current_docs and current_docs[0]["doc_id"] != row["doc_id"]:
                    finished_docs.extend(current_docs)
                    current_docs = []
                if row["edit"] is None:
                    current_docs.append(row)
                    continue
                for doc in current_docs:
                    edited = self._edit(doc["text"], doc["tree"], [row["edit"]])
                    edited["reencoded_chars"] += doc["reencoded_chars"]
                    doc.update(edited)
            if finished_docs:
                yield pa.RecordBatch.from_pylist(finished_docs, schema)
        if current_docs:
            yield pa.RecordBatch.from_pylist(current_docs, schema)

    def _encoding_with(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    def _count(self, segment: str) -> int:
        if (
            len(segment) < _LONG_WHITESPACE_CHARS
            or len(parts := _LONG_WHITESPACE_PATTERN.split(segment)) == 1
        ):
            return len(self.encoding.encode_ordinary(segment))
        encodings = cycle([self.encoding, self._encoding_with(r"\s+")])
        return sum(
            len(encoding.encode_ordinary(part))
            for encoding, part in zip(encodings, parts)
        )

    def _leaves(self, text: str, min_chars: int) -> Iterator[Leaf]:
        start = 0
        while start < len(text):
            boundary = _PRE_TOKEN_END_PATTERN.search(text, start + min_chars - 1)
            end = boundary.end() if boundary else len(text)
            yield end - start, self._count(text[start:end])
            start = end

    def _edit(
        self, text: str, tree: dict | None, edits: list[dict | None] | None
    ) -> dict:
        if tree is None or tree["chars"][1] != len(text):
            raise ValueError("A segment tree is missing, or was made for another text.")
        seg_tree, n_reencoded = _SegmentTree(**tree), 0
        for edit in edits or []:
            if edit is None or edit["start"] is None:
                continue
            start = min(max(edit["start"], 0), len(text))
            end = min(start + max(edit["n_deleted"] or 0, 0), len(text))
            # Include an unedited character on each side to keep the region on pre-token boundaries.
            (first_leaf, low), (last_leaf, last_start) = seg_tree.leaf_at(
                start - 1
            ), seg_tree.leaf_at(end)
            nodes = range(first_leaf, last_leaf + 1)
            high = last_start + seg_tree.chars[last_leaf]
            region = text[low:start] + (edit["inserted"] or "") + text[end:high]

            chars_per_leaf = math.ceil(len(region) / len(nodes))
            fits = chars_per_leaf <= _MAX_STRETCH * self.leaf_chars
            leaves = self._leaves(region, chars_per_leaf if fits else self.leaf_chars)
            seg_tree = seg_tree.replace(nodes, list(leaves))
            text = text[:low] + region + text[high:]
            n_reencoded = n_reencoded + len(region)
        return {"text": text, "tree": vars(seg_tree), "reencoded_chars": n_reencoded}


def build_segment_tree(text: Column | str, counter: TokenCounter) -> Column:
    """Build the segment tree to store with a text of any length. Null text is treated as empty."""
    return streaming_udf(counter.trees, _TREE_TYPE)(text_or_empty(text))


def token_count(tree: Column) -> Column:
    """Return a segment tree's total token count. Special tokens count as ordinary text."""
    return tree["tokens"][1].cast("bigint")


def apply_edits(
    text: Column, tree: Column, edits: Column, counter: TokenCounter
) -> Column:
    """Apply edits and return a struct of the updated ``text``, ``tree`` and ``reencoded_chars``.

    ``edits`` is an array of structs, each replacing ``n_deleted`` code points at zero-based offset
    ``start`` with ``inserted``. Edits are applied sequentially, each clamped to the current text.
    Edits with a null start are skipped, and other nulls are treated as zero or empty. Raises an
    error if the tree's character count does not match the text length.
    """
    edits = edits.cast(f"array<{_EDIT_TYPE}>").alias("edits")
    row = F.struct(text_or_empty(text).alias("text"), tree.alias("tree"), edits)
    return_type = f"struct<text: string, tree: {_TREE_TYPE}, reencoded_chars: bigint>"
    return streaming_udf(counter.edited, return_type)(row)


def apply_edit_log(
    stored_docs: DataFrame, edit_log: DataFrame, counter: TokenCounter
) -> DataFrame:
    """Apply an edit log, returning ``doc_id``, ``text``, ``tree`` and ``reencoded_chars`` per row.

    ``edit_log`` has one row per edit: ``doc_id``, ``step`` and the fields used by ``apply_edits``.
    Edits are ordered by step (nulls first), then by content. Each depends on the previous result,
    so they are sorted after their document and streamed, which supports any number of edits.
    Documents without edits are neither sorted nor sent to Python.

    Null text is treated as empty. Rows with the same id each receive that id's edits, and duplicate
    edits are applied again. Null ids never match. Other columns and edits to unknown documents are
    ignored, and empty input produces empty output.
    """
    doc_id = F.col("doc_id").cast("bigint")
    zero = F.lit(0).cast("bigint")
    docs = stored_docs.select(
        doc_id,
        text_or_empty("text").alias("text"),
        "tree",
        zero.alias("reencoded_chars"),
    )
    edit = F.struct("start", "n_deleted", text_or_empty("inserted")).cast(_EDIT_TYPE)
    edits = edit_log.where(doc_id.isNotNull()).select(
        doc_id, "step", edit.alias("edit")
    )
    edited_ids = broadcast_if_small(edits.select("doc_id").distinct())

    edited_docs = (
        union_all([docs.join(edited_ids, "doc_id", "left_semi"), edits])
        .repartition("doc_id")
        .sortWithinPartitions("doc_id", "step", "edit")
        .drop("step")
        .mapInArrow(counter.followed, docs.schema.toNullable())
    )
    return edited_docs.unionByName(docs.join(edited_ids, "doc_id", "left_anti"))
