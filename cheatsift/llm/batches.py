"""Arrow UDFs that process about a megabyte at a time, regardless of Spark's batch size."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 2**20

BatchFunction = Callable[[pa.Array], pa.Array]


def small_batches(values: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of at most ``max_bytes``. An oversized value gets its own chunk."""
    if len(values) > 1 and values.nbytes > max_bytes:
        mid = len(values) // 2
        yield from small_batches(values[:mid], max_bytes)
        yield from small_batches(values[mid:], max_bytes)
    else:
        yield values


def summary_udf(
    batch_fn: BatchFunction, return_type: str, max_bytes: int = BATCH_BYTES
) -> Callable[[Column], Column]:
    """Create a UDF for small outputs. All such UDFs in one projection share a Python worker."""

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(chunk) for chunk in small_batches(values, max_bytes)]
        )

    return F.arrow_udf(apply, return_type)


def streaming_udf(
    batch_fn: BatchFunction, return_type: str, max_bytes: int = BATCH_BYTES
) -> Callable[[Column], Column]:
    """Create an iterator UDF that yields results in chunks, for outputs as large as the input."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield from map(batch_fn, small_batches(values, max_bytes))

    return F.arrow_udf(apply, return_type)


def to_struct_array(**fields: object) -> pa.StructArray:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
