"""Apply an arbitrary chat template to conversations and compute loss masks.

A template is an opaque function from a list of turns to a string. It is called on each prefix of
the conversation. A turn's span is the output it adds, and its text is located by substituting
placeholders and checking which part changes. A template rewrites history if adding a turn changes
previously rendered output, for example by stripping the reasoning from earlier responses.
"""

import html
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from itertools import starmap
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cheatsift.llm.batches import streaming_udf
from cheatsift.llm.corpus import text_or_empty
from cheatsift.operators.ordered import with_running_totals
from cheatsift.operators.skew import join_lookup


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]

_TAGGED_TURN = re.compile(r"<turn ([^>]*)>\n([^<]*)</turn>\n")
_PLACEHOLDER_TEXTS = ("a", "z")
_SPAN_TYPE = "struct<role: string, start: int, end: int, text_start: int, text_end: int, loss: boolean>"
_FORMATTED_TYPE = (
    f"struct<text: string, spans: array<{_SPAN_TYPE}>, rewrites_history: boolean>"
)


@dataclass(frozen=True)
class PerTurnTemplate:
    """A template that renders each turn from its role and text, independently of earlier turns."""

    render_turn: Callable[[str, str], str]

    def __call__(self, turns: Sequence[Turn]) -> str:
        return "".join(starmap(self.render_turn, turns))


def _render_tagged_turn(role: str, text: str) -> str:
    """Render a turn as ``<turn ROLE>``, a newline, the text and ``</turn>``.

    ``&``, ``<`` and ``>`` are HTML-escaped so that the text cannot inject turn delimiters.
    """
    return f"<turn {html.escape(role, quote=False)}>\n{html.escape(text, quote=False)}</turn>\n"


tagged_template = PerTurnTemplate(_render_tagged_turn)


def unescape(escaped: str) -> str:
    """Reverse the escaping that ``tagged_template`` applies to a role or text."""
    return escaped.replace("&lt;", "<").replace("&gt;", ">").replace("&amp;", "&")


def parse_tagged(formatted: str) -> list[Turn]:
    """Parse the output of ``tagged_template`` back into turns."""
    return [Turn(*map(unescape, groups)) for groups in _TAGGED_TURN.findall(formatted)]


def format_conversations(
    turns: DataFrame,
    template: Template = tagged_template,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = 128,
) -> DataFrame:
    """Render conversations as training examples, one row per example.

    Returns ``conv_id``, ``part``, ``n_parts``, ``text``, ``spans`` and ``rewrites_history``.

    A template may depend on any earlier turn, so each conversation is rendered as one example,
    regardless of length. The exception is ``PerTurnTemplate``: conversations longer than
    ``max_turns`` are split across tasks into parts, numbered from 0, whose texts concatenate to
    the full conversation.

    ``spans`` has one struct per turn: its ``role``, the turn's ``start`` and ``end``, its text's
    ``text_start`` and ``text_end``, and whether that text contributes to the ``loss``. Offsets are
    zero-based, in code points. Turns that the template later rewrote or moved are omitted.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows become
    duplicate turns. Null roles and texts are treated as empty, texts are never truncated, and rows
    with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    produces empty output.
    """

    def render_batch(batch: pa.Array) -> pa.Array:
        conversations = (
            [Turn(row["role"], row["text"]) for row in rows]
            for rows in batch.to_pylist()
        )
        return pa.array(
            [_render_by_prefixes(conv, template, loss_roles) for conv in conversations]
        )

    group_cols = ["conv_id", "part", "n_parts"]
    sorted_turns = F.sort_array(F.collect_list("turn")).alias("turns")
    df = turns.select("conv_id", _sortable_turn().alias("turn"))
    is_splittable = isinstance(template, PerTurnTemplate)
    parts = _split_into_parts(df, max_turns) if is_splittable else _as_single_part(df)
    examples = parts.groupBy(*group_cols).agg(sorted_turns)
    formatted = streaming_udf(render_batch, _FORMATTED_TYPE)("turns").alias("formatted")
    return examples.select(*group_cols, formatted).select(*group_cols, "formatted.*")


def _sortable_turn() -> Column:
    return F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )


def _as_single_part(df: DataFrame) -> DataFrame:
    return df.selectExpr("conv_id", "turn", "0L AS part", "1L AS n_parts")


def _split_into_parts(df: DataFrame, max_turns: int) -> DataFrame:
    """Assign each ``turn`` to a ``part`` of at most ``max_turns`` turns, and add ``n_parts``."""
    # Wrap the join key in a struct to make the join null-safe.
    df = df.withColumn("key", F.struct("conv_id"))
    n_parts = F.ceil(F.count("*") / max_turns).alias("n_parts")
    long_conversations = df.groupBy("key").agg(n_parts).where(F.col("n_parts") > 1)
    df = join_lookup(df, long_conversations, ["key"], "left")

    single_part = _as_single_part(df.where(F.col("n_parts").isNull()))
    multi_part = df.where(F.col("n_parts").isNotNull()).withColumn("n", F.lit(1))
    numbered = with_running_totals(multi_part, ["key"], ["turn"], ["n"])
    part = F.floor((F.col("n_running") - 1) / max_turns)
    return numbered.select("conv_id", "turn", part.alias("part"), "n_parts").union(
        single_part
    )


def _render_by_prefixes(
    turns: list[Turn], template: Template, loss_roles: Collection[str]
) -> dict:
    rendered, spans, rewrites_history = "", [], False
    for turn_idx, turn in enumerate(turns):
        history = turns[:turn_idx]
        previous, rendered = rendered, template([*history, turn])
        probe_a, probe_b = (
            template([*history, Turn(turn.role, text)]) for text in _PLACEHOLDER_TEXTS
        )

        text_start = min(
            _common_prefix_length(probe_a, probe_b),
            _common_prefix_length(probe_a, rendered),
        )
        reversed_tails = [
            output[text_start:][::-1] for output in (probe_a, probe_b, rendered)
        ]
        suffix_len = min(
            _common_prefix_length(reversed_tails[0], tail)
            for tail in reversed_tails[1:]
        )
        start = min(_common_prefix_length(previous, rendered), text_start)

        while spans and spans[-1]["text_end"] > start:
            spans.pop()
            rewrites_history = True
        if spans:
            # The previous output's suffix, such as an EOS token, may no longer be present.
            spans[-1]["end"] = min(spans[-1]["end"], start)
        spans.append(
            {
                "role": turn.role,
                "start": start,
                "end": len(rendered),
                "text_start": text_start,
                "text_end": len(rendered) - suffix_len,
                "loss": turn.role in loss_roles,
            }
        )
    return {"text": rendered, "spans": spans, "rewrites_history": rewrites_history}


def _common_prefix_length(first: str, second: str) -> int:
    """Find the length of the longest common prefix using binary search."""
    low, high = 0, min(len(first), len(second))
    while low < high:
        mid = (low + high + 1) // 2
        if first.startswith(second[low:mid], low):
            low = mid
        else:
            high = mid - 1
    return low
