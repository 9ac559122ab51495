"""Arithmetic on feature vectors stored as array columns."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def total(vector: Column) -> Column:
    """Sum the elements of a vector."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two vectors."""
    return total(F.zip_with(left, right, lambda x, y: x * y))


def distance(left: Column, right: Column) -> Column:
    """Compute the Euclidean distance between two vectors."""
    return F.sqrt(total(F.zip_with(left, right, lambda x, y: (x - y) * (x - y))))


def entries(dense_vector: str) -> Column:
    """Return a dense ML vector's underlying array, avoiding the ``vector_to_array`` conversion."""
    return F.unwrap_udt(dense_vector)["values"]


def _divide_by_scalar(vector: Column, divisor: Column) -> Column:
    """Divide a vector by a scalar. ``array_repeat`` evaluates the divisor once, not per element."""
    return F.zip_with(
        vector, F.array_repeat(divisor, F.size(vector)), lambda x, y: x / y
    )


def scale_by_min_nonzero(counts: Column) -> Column:
    """Divide counts by the smallest nonzero count. Proportional vectors yield identical doubles."""
    min_nonzero = F.array_min(F.array_remove(counts, 0))
    return F.when(F.array_contains(counts, 1), counts).otherwise(
        _divide_by_scalar(counts, min_nonzero)
    )


def rescale_for_norm(vector: Column) -> Column:
    """Divide a vector by its largest absolute value if squaring could overflow or underflow."""
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    in_range = max_abs.between(1e-150, 1e150) | (max_abs == 0)
    return F.when(in_range, vector).otherwise(_divide_by_scalar(vector, max_abs))


def resize(vector: Column, width: int) -> Column:
    """Zero-pad or truncate a vector to ``width`` elements."""
    return F.slice(F.concat(vector, F.array_repeat(F.lit(0), width)), 1, width)


def densify(indices: Column, values: Column, width: int) -> Column:
    """Convert a sparse vector to a dense one. Indices must be 0-based and strictly ascending."""
    zeros_before = F.zip_with(
        F.array_append(indices, width),
        F.array_prepend(indices, -1),
        lambda index, prev_index: index - prev_index - 1,
    )
    segments = F.zip_with(
        zeros_before,
        values,
        lambda n, value: F.array_append(F.array_repeat(F.lit(0), n), value),
    )
    return F.slice(F.flatten(segments), 1, width)
