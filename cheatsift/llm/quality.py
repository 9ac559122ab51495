"""Filter out low-quality documents with two fixed rules, then an isolation forest on text statistics.

The forest is trained on a bounded sample of the labelled documents. The anomaly score threshold is
then calibrated on all of them. Scoring a corpus takes a single pass with no shuffle.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cheatsift.llm.arrays import GOLDEN_RATIO_64, changes, count_per_sequence
from cheatsift.llm.batches import to_struct_array, summary_udf
from cheatsift.llm.corpus import text_or_empty, with_row_struct
from cheatsift.llm.isolation_forest import IsolationForest
from cheatsift.llm.words import Words, window_hashes
from cheatsift.runtime import fits_broadcast, materialize, with_column_no_pushdown

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
_STATISTICS_TYPE = f"struct<{', '.join(f'{name}: bigint' for name in STATISTICS)}>"
# Features are ratios so that length alone does not make a document anomalous. A square-root
# transform keeps extreme outliers from taking nearly all splits at the expense of milder ones.
_RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
)
# Scores are rounded to limit the number of candidate thresholds.
_SCORE_DIGITS = 4


class QualityModel(NamedTuple):
    """An isolation ``forest`` and the score ``threshold`` above which a document is anomalous."""

    forest: IsolationForest
    threshold: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_sample: int = 20_000,
    n_trees: int = 100,
    tree_size: int = 2048,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on labelled documents that pass the fixed rules. ``quality`` 0 marks junk.

    The forest is trained on at most ``max_sample`` of these documents, sampled by hash. The
    threshold minimizes misclassifications over all of them. Null ids and labels are ignored, and
    the lowest label per id is used. Unless both classes are present, no document is anomalous.
    """
    labelled = materialize(_labelled_statistics(docs, labels))
    sorted_by_hash = labelled.orderBy(F.xxhash64("doc_id", F.lit(seed)), "statistics")
    sample = sorted_by_hash.limit(max_sample).toArrow()
    features = _ratio_features(sample["statistics"].combine_chunks())
    is_good = sample["good"].to_numpy()
    forest = IsolationForest(features, is_good, n_trees, tree_size, seed)

    score = summary_udf(lambda statistics: _scores(forest, statistics), "double")(
        "statistics"
    )
    counts = F.count_if("good").alias("n_good"), F.count_if(~F.col("good")).alias(
        "n_junk"
    )
    histogram = (
        labelled.select(score.alias("score"), "good")
        .groupBy("score")
        .agg(*counts)
        .toArrow()
    )
    columns = (column.to_numpy() for column in histogram.sort_by("score").columns)
    return QualityModel(forest, _find_best_threshold(*columns))


def assess_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Compute text statistics, an anomaly score and a keep decision for each input row.

    Returns ``doc_id``, the statistics below, ``anomaly``, ``base_failed``, ``kept`` and ``row``.

    - ``n_words``: word count, and ``word_chars``: total code points in those words.
    - ``n_symbols``: characters in ``SYMBOLS``.
    - ``n_lines``: non-blank lines, and ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.

    ``base_failed`` is true if the text has fewer than 50 words or more than half are in repeated
    trigrams. A document is ``kept`` if it passes both rules and is not anomalous.

    A null text has no words, and texts are never truncated. Each row is scored on its text alone,
    even if its id is null or duplicated. Other columns are preserved in ``row`` regardless of name.
    Empty input produces an empty result.
    """
    forest = model.forest

    def score_texts(texts: pa.Array) -> pa.Array:
        statistics = _compute_statistics(texts)
        return to_struct_array(
            statistics=statistics, anomaly=_scores(forest, statistics)
        )

    return_type = f"struct<statistics: {_STATISTICS_TYPE}, anomaly: double>"
    metrics = summary_udf(score_texts, return_type)(text_or_empty("row.text"))
    base_failed = _fails_rules(F.col("found.statistics"))
    return with_column_no_pushdown(
        with_row_struct(docs, "doc_id"), "found", metrics
    ).select(
        "doc_id",
        "found.statistics.*",
        "found.anomaly",
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("found.anomaly") <= model.threshold)).alias("kept"),
        "row",
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter ``docs`` with a quality model fitted on ``labels``, preserving all columns."""
    return (
        assess_quality(docs, fit_quality_model(docs, labels))
        .where("kept")
        .select("row.*")
    )


def _labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``statistics`` and the ``good`` flag for labelled rows that pass the fixed rules.

    Text is never shuffled. If the labels are small enough to broadcast, they filter the texts
    first. Otherwise, statistics are computed for all texts and then joined to the labels.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    doc_labels = materialize(doc_labels)
    texts = docs.select("doc_id", "text")
    statistics = summary_udf(_compute_statistics, _STATISTICS_TYPE)(
        text_or_empty("text")
    )

    def filter_by_rules(df: DataFrame) -> DataFrame:
        stats_df = with_column_no_pushdown(df, "statistics", statistics).drop("text")
        return stats_df.where(~_fails_rules(F.col("statistics")))

    if fits_broadcast(doc_labels):
        return filter_by_rules(texts.join(F.broadcast(doc_labels), "doc_id"))
    return filter_by_rules(texts).join(doc_labels, "doc_id")


def _fails_rules(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    n_repeat_words = statistics["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True
    is_char_start = words.data & 0xC0 != 0x80
    lines_per_doc = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return to_struct_array(
        n_words=words.counts,
        word_chars=count_per_sequence(
            words.in_word & is_char_start, words.byte_offsets
        ),
        n_symbols=count_per_sequence(is_symbol[words.data], words.byte_offsets),
        n_dup_lines=[
            len(doc_lines) - len(set(doc_lines)) for doc_lines in lines_per_doc
        ],
        n_repeat_words=count_per_sequence(_in_repeated_window(words), words.offsets),
        n_lines=[len(doc_lines) for doc_lines in lines_per_doc],
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    hashes = window_hashes(words.hashes(), REPEAT_WINDOW)[starts]
    hashes += words.owner[starts].view(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(hashes)
    is_run_start = changes(hashes[order])
    repeated_starts = starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
    repeat_mask = np.zeros(len(words.starts), bool)
    repeat_mask[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return repeat_mask


def _ratio_features(statistics: pa.StructArray) -> np.ndarray:
    counts = {name: statistics.field(name).to_numpy() for name in STATISTICS}
    return np.sqrt(
        [counts[numer] / np.maximum(counts[denom], 1) for numer, denom in _RATIOS]
    ).T


def _scores(forest: IsolationForest, statistics: pa.StructArray) -> pa.Array:
    return pa.array(forest.scores(_ratio_features(statistics)).round(_SCORE_DIGITS))


def _find_best_threshold(
    scores: np.ndarray, n_good: np.ndarray, n_junk: np.ndarray
) -> float:
    """Return the midpoint between adjacent scores that minimizes misclassifications.

    ``scores`` must be in ascending order. Ties go to the highest threshold.
    """
    if not (n_good.any() and n_junk.any()):
        return math.inf
    n_errors = np.cumsum(n_junk) + n_good.sum() - np.cumsum(n_good)
    best_index = np.flatnonzero(n_errors == n_errors.min())[-1]
    return float(np.append(scores, math.inf)[best_index : best_index + 2].mean())
