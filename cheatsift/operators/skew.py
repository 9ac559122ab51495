"""Joins and aggregations for skewed data, where one key may hold a large share of all rows."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cheatsift.conventions import SEED
from cheatsift.functions.scalars import isin_numbers
from cheatsift.runtime import fits_broadcast, materialize, shuffle_partitions, union_all

MIN_TASK_ROWS, MAX_TASK_ROWS = 50_000, 500_000

_ROWS_PER_SAMPLED_ROW = 1000
_KEY = "_hot_key"
_SALT = "_salt"
_N_SALTS = "_n_salts"


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with a ``lookup`` that has few rows per key. Null keys never match.

    The lookup is materialized, then broadcast if it is small enough. Otherwise this falls back to
    ``salted_join``. ``how`` must be ``inner`` or a left join type.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its row count.

    A key is hot if its row count exceeds the average partition size, so there are fewer hot keys
    than partitions. Their lookup rows are replicated for each salt. ``rows`` is scanned twice.
    The salt is a hash of the whole row, so pre-aggregate large numbers of identical rows.
    """
    key_hash = F.xxhash64(*keys)
    key_counts = materialize(rows.groupBy(key_hash.alias(_KEY)).count())
    n_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    rows_per_partition = n_rows // shuffle_partitions(rows.sparkSession) + 1
    n_tasks = F.ceil(F.col("count") / rows_per_partition)
    hot_keys = F.broadcast(
        key_counts.where(n_tasks > 1).select(_KEY, n_tasks.alias(_N_SALTS))
    )

    n_salts = F.coalesce(_N_SALTS, F.lit(1))
    row_salt = F.pmod(F.xxhash64(*rows.columns), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    left, right = (
        df.withColumn(_KEY, key_hash)
        .join(hot_keys, _KEY, "left")
        .withColumn(_SALT, salt)
        for df, salt in ((rows, row_salt), (lookup, all_salts))
    )
    joined = left.drop(_KEY, _N_SALTS).join(
        right.drop(_KEY, _N_SALTS), [*keys, _SALT], how
    )
    return joined.drop(_SALT)


def reduce_in_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    *subkeys: Column,
    **reducers: Callable[[str], Column],
) -> DataFrame:
    """Aggregate to one row per key, using range partitions of bounded size.

    The partition count grows with the input, regardless of the shuffle partition setting. Hot keys
    that could fill a partition alone are pre-aggregated map-side, so each reducer must be safe to
    reapply to its own output, like ``sum`` and ``min``. ``rows`` is scanned several times.
    Sampling only affects partitioning, not the result.

    ``subkeys`` are additional grouping expressions. They are evaluated in the aggregating task, so
    they add no shuffle cost. Like the reducers, they must be safe to reapply to their own output.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        agg_exprs = (reducer(name).alias(name) for name, reducer in reducers.items())
        return df.groupBy(*keys, *subkeys).agg(*agg_exprs)

    hashed = rows.withColumn(_KEY, F.xxhash64(*keys))
    sample_counts = hashed.sample(1 / _ROWS_PER_SAMPLED_ROW, SEED).groupBy(_KEY).count()
    estimated_rows = F.col("count") * _ROWS_PER_SAMPLED_ROW
    hot_key = F.when(estimated_rows >= MIN_TASK_ROWS, F.col(_KEY))
    n_rows, hot_keys = sample_counts.agg(
        F.coalesce(F.sum(estimated_rows), F.lit(0)), F.collect_list(hot_key)
    ).first()
    if hot_keys:
        is_hot = isin_numbers(_KEY, hot_keys)
        rows = union_all([hashed.where(~is_hot), aggregate(hashed.where(is_hot))])

    target_parallelism = min(
        shuffle_partitions(rows.sparkSession), n_rows // MIN_TASK_ROWS
    )
    n_partitions = max(1, target_parallelism, math.ceil(n_rows / MAX_TASK_ROWS))
    return aggregate(rows.repartitionByRange(n_partitions, *keys))
