"""First and second moments of a vector column, for each pair of slots."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SLOT_PAIR_SCHEMA = "slot_a int, slot_b int"
_SUMS_SCHEMA = (
    "n double, n_both double, sum_a double, sum_b double, "
    "sum_aa double, sum_bb double, sum_ab double"
)
MOMENT_SCHEMA = f"{_SLOT_PAIR_SCHEMA}, {_SUMS_SCHEMA}"


def compute_pairwise_moments(
    rows: DataFrame,
    vector: Column,
    width: int,
    keys: Sequence[str] = (),
    origin: Sequence[float] | None = None,
) -> DataFrame:
    """Compute sums, sums of squares and cross products per group and pair ``slot_a <= slot_b``.

    ``n`` counts all rows, and ``n_both`` the rows where both values are non-zero. Values are centred
    on ``origin``; a point within the data avoids catastrophic cancellation in variances. Each task
    reduces its rows to one matrix per group before the shuffle, so keys should have low cardinality.
    """
    keys = list(keys)
    centre = np.zeros(width) if origin is None else np.asarray(origin, dtype=float)

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Append a column of ones so that the Gram matrix also contains the sums and the row count.
        gram_matrices, cooccurrences = {}, {}
        for batch in batches:
            for key, group in batch.groupby(keys) if keys else [((), batch)]:
                values = np.stack(group["vector"].to_numpy())
                centred = np.column_stack([values - centre, np.ones(len(values))])
                nonzero = (values != 0).astype(float)
                gram_matrices[key] = gram_matrices.get(key, 0) + centred.T @ centred
                cooccurrences[key] = cooccurrences.get(key, 0) + nonzero.T @ nonzero

        a, b = np.triu_indices(width)
        for key, gram in gram_matrices.items():
            yield pd.DataFrame(
                {
                    **dict(zip(keys, key, strict=True)),
                    "slot_a": a,
                    "slot_b": b,
                    "n": gram[-1, -1],
                    "n_both": cooccurrences[key][a, b],
                    "sum_a": gram[a, -1],
                    "sum_b": gram[b, -1],
                    "sum_aa": gram[a, a],
                    "sum_bb": gram[b, b],
                    "sum_ab": gram[a, b],
                }
            )

    schema = StructType(
        [*(rows.schema[key] for key in keys), *StructType.fromDDL(MOMENT_SCHEMA)]
    )
    return (
        rows.select(*keys, vector.alias("vector"))
        .mapInPandas(aggregate_partition, schema)
        .groupBy(*keys, "slot_a", "slot_b")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in StructType.fromDDL(_SUMS_SCHEMA).names
            )
        )
    )
