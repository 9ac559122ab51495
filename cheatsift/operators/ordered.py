"""Skew-resistant window functions for groups that are too large for one task.

A standard window sends each group to a single task. These functions range-partition the rows about
evenly instead, apply the window within each partition, and exchange only a few rows per partition
to combine the results. Group keys must not be null, and the sort key must be unique within a group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cheatsift.runtime import (
    create_local_df,
    materialize,
    shuffle_partitions,
    union_all,
)

# Groups below this size are not worth splitting.
MIN_HOT_ROWS = 10_000

_RANGE = "_range"

SortOrder = Sequence[Column | str]
# Output column name -> (source column, row offset; -1 is the previous row).
NeighbourOffsets = dict[str, tuple[str, int]]


def _partition_by_range(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition the rows and add the partition ID, which follows the sort order.

    Partition boundaries are sampled, so the result is materialized to keep them stable.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        _RANGE, F.spark_partition_id()
    )
    return materialize(partitioned)


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, value_cols: Sequence[str]
) -> DataFrame:
    """Add each group's inclusive cumulative sum, ``<col>_running``, and its total, ``<col>_total``.

    Each partition starts with an extra row that carries the sum of the preceding partitions. Joining
    those sums instead could make Spark broadcast the input based on a bad size estimate.
    """
    partitioned = _partition_by_range(rows, keys, order)
    partition_keys = [*keys, _RANGE]

    subtotals = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    group_window = Window.partitionBy(*keys).orderBy(_RANGE)
    preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_rows = subtotals.select(
        *partition_keys,
        F.lit(True).alias("_opening"),
        *(F.sum(name).over(preceding_frame).alias(name) for name in value_cols),
        *(F.sum(name).over(full_frame).alias(f"{name}_total") for name in value_cols),
    )

    partition_window = Window.partitionBy(*partition_keys).orderBy(
        F.desc("_opening"), *order
    )
    running_frame = partition_window.rowsBetween(Window.unboundedPreceding, 0)
    sums = {f"{name}_running": F.sum(name).over(running_frame) for name in value_cols}
    sums |= {
        f"{name}_total": F.first(f"{name}_total").over(running_frame)
        for name in value_cols
    }
    summed = union_all([partitioned, carry_rows]).withColumns(sums)
    return summed.where(F.col("_opening").isNull()).drop(_RANGE, "_opening")


def with_position(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Add ``position``, a 1-based global row number, and ``n_positions``, the total row count.

    Rows are shuffled, numbered within each partition and materialized once. A broadcast offset per
    partition converts those numbers to global positions, so the result is cheap to read repeatedly.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {_RANGE: F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
    numbered = materialize(sorted_rows.withColumns(id_cols))

    offsets, n_rows = [], 0
    partition_stats = (
        numbered.groupBy(_RANGE).agg(F.min("_row"), F.count("*")).collect()
    )
    for partition_id, first_row_id, size in sorted(partition_stats):
        offsets.append((partition_id, n_rows + 1 - first_row_id))
        n_rows += size
    offset_lookup = create_local_df(
        rows.sparkSession, offsets, f"{_RANGE} int, _shift bigint"
    )
    return numbered.join(F.broadcast(offset_lookup), _RANGE).select(
        *rows.columns,
        (F.col("_row") + F.col("_shift")).alias("position"),
        F.lit(n_rows).cast("bigint").alias("n_positions"),
    )


def with_neighbours(
    rows: DataFrame,
    keys: list[str],
    order: SortOrder,
    neighbours: NeighbourOffsets,
    then: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    sizes: DataFrame | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Add ``lag`` and ``lead`` columns within each group, handling skewed keys.

    ``rows`` is read several times and should be materialized. Only hot keys are range-partitioned;
    all others take a single shuffle. ``then`` is an optional per-group transform, applied before
    the hot and regular rows are unioned so that it reuses that shuffle. Pass each group's
    precomputed ``count`` as ``sizes`` to save a scan. If given, ``only`` has one row per group to
    keep and is joined to the rows before they are sorted.
    """

    def filter_groups(rows: DataFrame) -> DataFrame:
        return rows if only is None else rows.join(only.hint("shuffle_hash"), keys)

    group_window = Window.partitionBy(*keys).orderBy(*order)
    hot_keys = _find_hot_keys(
        materialize(rows.groupBy(*keys).count()) if sizes is None else sizes
    )
    if hot_keys.isEmpty():
        return then(
            filter_groups(rows).withColumns(
                _build_offset_columns(neighbours, group_window)
            )
        )

    regular_rows = filter_groups(rows.join(F.broadcast(hot_keys), keys, "left_anti"))
    hot_rows = rows.join(F.broadcast(filter_groups(hot_keys)), keys)
    return then(
        regular_rows.withColumns(_build_offset_columns(neighbours, group_window))
    ).unionByName(
        then(_with_neighbours_across_ranges(hot_rows, keys, order, neighbours))
    )


def _build_offset_columns(
    neighbours: NeighbourOffsets, window: WindowSpec
) -> dict[str, Column]:
    return {
        name: F.lead(source, offset).over(window)
        for name, (source, offset) in neighbours.items()
    }


def _find_hot_keys(sizes: DataFrame) -> DataFrame:
    """Find keys whose row count exceeds both ``MIN_HOT_ROWS`` and half the average partition size.

    This returns at most twice as many keys as there are shuffle partitions.
    """
    n_rows = sizes.agg(F.sum("count")).first()[0] or 0
    threshold = max(
        MIN_HOT_ROWS, n_rows // (2 * shuffle_partitions(sizes.sparkSession))
    )
    return sizes.where(F.col("count") > threshold).drop("count")


def _with_neighbours_across_ranges(
    rows: DataFrame, keys: list[str], order: SortOrder, neighbours: NeighbourOffsets
) -> DataFrame:
    """Compute lag and lead values per range partition, then recompute them for boundary rows."""
    max_offset = max(abs(offset) for _, offset in neighbours.values())
    partition_window = Window.partitionBy(*keys, _RANGE).orderBy(*order)

    def is_near_boundary(n_rows: int) -> Column:
        before, after = (
            F.lead(_RANGE, offset).over(partition_window)
            for offset in (-n_rows, n_rows)
        )
        return before.isNull() | after.isNull()

    partitioned = _partition_by_range(rows, keys, order).withColumns(
        {
            **_build_offset_columns(neighbours, partition_window),
            "_incomplete": is_near_boundary(max_offset),
            "_context": is_near_boundary(2 * max_offset),
        }
    )
    boundary_rows = (
        partitioned.where("_context")
        .withColumns(
            _build_offset_columns(neighbours, Window.partitionBy(*keys).orderBy(*order))
        )
        .where("_incomplete")
    )
    interior_rows = partitioned.where(~F.col("_incomplete"))
    return interior_rows.unionByName(boundary_rows).drop(
        _RANGE, "_incomplete", "_context"
    )
