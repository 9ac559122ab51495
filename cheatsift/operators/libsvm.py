"""Parser for LibSVM text (``label index:value ...``). Malformed lines never fail the job."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cheatsift.functions import vectors
from cheatsift.functions.scalars import is_label, strip
from cheatsift.runtime import repartition_if_small, with_column_no_pushdown

# The number of slots in stored feature vectors.
SAVED_WIDTH = 200

_NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# The possessive quantifier keeps matching iterative, avoiding a stack overflow on long lines.
_LINE_PATTERN = rf"\A{_NUMBER_PATTERN}(?: +[0-9]+:{_NUMBER_PATTERN})*+\z"


def parse_lines(lines: DataFrame, width: int = SAVED_WIDTH) -> DataFrame:
    """Parse and validate each ``line``, skipping blank lines and comments.

    Adds ``label``, the 1-based ``indexes``, their ``values``, and the ``reason`` a line is
    malformed (null for valid lines).
    """
    text = F.col("_text")
    indexes = F.col("indexes")
    values = F.col("values")

    def extract_numbers(pattern: str) -> Column:
        return F.regexp_extract_all(text, F.lit(pattern)).cast("array<double>")

    fields = F.struct(
        (F.substring_index(text, " ", 1).cast("double") + 0.0).alias("label"),
        extract_numbers(" ([0-9]+):").alias("indexes"),
        extract_numbers(":([^ ]+)").alias("values"),
    )
    reason = (
        F.when(F.col("label").isNull(), "bad_token")
        .when(~is_label("label"), "bad_label")
        .when(
            (F.array_min(indexes) < 1) | (F.array_max(indexes) > width),
            "index_out_of_range",
        )
        .when(
            ~_has_dense_indexes() & ~_is_strictly_ascending(indexes),
            "index_out_of_order",
        )
        .when(
            (F.array_min(values) < 0) | (F.array_max(values) == math.inf), "bad_value"
        )
    )

    stripped = with_column_no_pushdown(
        repartition_if_small(lines), "_text", strip(F.col("line"))
    )
    parsed = stripped.where((text != "") & ~text.startswith("#")).select(
        *lines.columns,
        F.inline_outer(F.when(text.rlike(_LINE_PATTERN), F.array(fields))),
    )
    return with_column_no_pushdown(parsed, "reason", reason)


def _has_dense_indexes() -> Column:
    """Check whether the indexes are exactly 1..n, the common case that skips the ordering check."""
    return F.expr("indexes = cast(sequence(1, size(indexes)) AS ARRAY<DOUBLE>)")


def _is_strictly_ascending(numbers: Column) -> Column:
    return numbers == F.array_distinct(F.sort_array(numbers))


def _slots() -> Column:
    return F.expr("transform(indexes, index -> int(index) - 1)")


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their ID and reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "example_id", "reason", "line"
    )


def to_sparse_examples(parsed: DataFrame) -> DataFrame:
    """Convert valid lines to ``example_id``, ``label``, 0-based ``slots`` and ``values``."""
    valid_lines = parsed.where(F.col("reason").isNull())
    return valid_lines.select("example_id", "label", _slots().alias("slots"), "values")


def to_dense_examples(parsed: DataFrame, width: int = SAVED_WIDTH) -> DataFrame:
    """Convert valid lines to ``example_id``, ``label`` and ``features`` of length ``width``."""
    values = F.col("values")
    features = F.when(
        F.size(values) == F.array_max("indexes"), vectors.resize(values, width)
    )
    features = features.otherwise(vectors.densify(_slots(), values, width))
    valid_lines = parsed.where(F.col("reason").isNull())
    return valid_lines.select("example_id", "label", features.alias("features"))
