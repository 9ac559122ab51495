"""Find ordinary sessions that are nearly identical to another player's plugin session.

Ordinary sessions are the queries, and plugin sessions are the references. Candidate pairs come from
random-hyperplane locality-sensitive hashing (LSH; Charikar, STOC 2002). Longer hashes produce fewer
candidates, but need more tables for the same recall. The hash length minimizes the combined cost,
estimated from the pairwise angles in a sample of the sessions.

Oversized buckets are split into tiles of bounded size. Queries search one tile of each of their
buckets first, and only unmatched queries continue to the remaining tiles.
"""

import logging
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cheatsift.conventions import ORDINARY_LABEL, PLUGIN_LABEL, SEED, SESSION_KEY
from cheatsift.runtime import broadcast_if_small, materialize, union_all

logger = logging.getLogger(__name__)

_SAMPLE_SESSIONS = 1000
# Cost of replicating a session to one more hash table, measured in comparisons.
_ROW_REPLICATION_COST = 32
_MAX_HASH_BITS = 48
# Small buckets are batched into Python UDF calls of about this many rows.
_ROWS_PER_CALL = 8192
_MATCH_SCHEMA = (
    "player string, d string, match_player string, match_d string, similarity double"
)


def find_similar_sessions(
    examples: DataFrame,
    width: int,
    min_similarity: float = 0.95,
    miss_rate: float = 0.02,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return one matching plugin session for each ordinary session that has a match.

    Features must be unit vectors. Every match is verified by its exact cosine similarity.
    A session is missed with a probability of at most ``miss_rate``.
    """
    examples = materialize(examples)
    sessions = examples.where(F.col("label") == ORDINARY_LABEL).unionByName(
        _select_reference_sessions(examples)
    )
    assign_buckets = _build_lsh_hasher(sessions, width, min_similarity, miss_rate)
    hashed = materialize(sessions.withColumn("buckets", assign_buckets("features")))

    sizes = materialize(_compute_bucket_sizes(hashed, tile_rows))
    totals = sizes.agg(F.sum("n_rows"), F.sum("n_pairs"), F.max("n_tiles")).first()
    n_rows, n_pairs, n_tiles = (total or 0 for total in totals)
    logger.info("Comparing at most %d pairs of sessions.", n_pairs)
    oversized = sizes.where(F.greatest("n_tiles", "n_shards") > 1).drop(
        "n_rows", "n_pairs"
    )
    oversized = broadcast_if_small(oversized)
    n_calls = n_rows // _ROWS_PER_CALL + 1

    matches, remaining, tiles = [], hashed, range(1)
    while tiles:
        matches.append(
            materialize(
                _search_buckets(remaining, oversized, tiles, n_calls, min_similarity)
            )
        )
        remaining = hashed.join(union_all(matches), SESSION_KEY, "left_anti")
        tiles = range(tiles.stop, min(8 * tiles.stop, n_tiles))
    return union_all(matches)


def _select_reference_sessions(examples: DataFrame) -> DataFrame:
    """Deduplicate plugin sessions by feature vector, keeping the min and max session keys.

    If any duplicate belongs to a player other than the query's, so does one of these two.
    """
    session_key = F.struct(*SESSION_KEY)
    return materialize(
        examples.where(F.col("label") == PLUGIN_LABEL)
        .groupBy("label", "features")
        .agg(
            F.array_distinct(F.array(F.min(session_key), F.max(session_key))).alias(
                "ends"
            )
        )
        .select(F.inline("ends"), "label", "features")
    )


def _to_feature_matrix(table: pa.Table) -> np.ndarray:
    values = table["features"].combine_chunks().flatten().to_numpy()
    return values.reshape(table.num_rows, len(values) // max(table.num_rows, 1))


def _collision_probability(similarity: np.ndarray | float) -> np.ndarray:
    """Return the probability that two unit vectors fall on the same side of a random hyperplane."""
    return 1 - np.arccos(np.clip(similarity, -1, 1)) / np.pi


def _build_lsh_hasher(
    sessions: DataFrame, width: int, min_similarity: float, miss_rate: float
) -> Callable[[str], Column]:
    """Build a UDF that buckets a vector in enough hash tables to meet ``miss_rate``."""
    queries, references = (
        sessions.where(F.col("label") == label)
        for label in (ORDINARY_LABEL, PLUGIN_LABEL)
    )
    left, right = (
        _to_feature_matrix(
            side.orderBy(F.xxhash64(*SESSION_KEY)).limit(_SAMPLE_SESSIONS).toArrow()
        )
        for side in (queries, references)
    )
    similarities = left @ right.T if left.size and right.size else np.zeros(1)
    # Estimate the references per query in each similarity bin below the match threshold.
    counts, bin_edges = np.histogram(similarities, 200, (-1, min_similarity))
    non_matches = counts / similarities.size * references.count()

    def count_required_tables(n_bits: int) -> int:
        miss_prob = 1 - _collision_probability(min_similarity) ** n_bits
        return (
            math.ceil(math.log(miss_rate, min(miss_prob, 1 - 1e-9))) if miss_prob else 1
        )

    def estimate_cost(n_bits: int) -> float:
        return count_required_tables(n_bits) * (
            _ROW_REPLICATION_COST
            + non_matches @ _collision_probability(bin_edges[1:]) ** n_bits
        )

    n_bits = min(range(1, _MAX_HASH_BITS + 1), key=estimate_cost)
    n_tables = count_required_tables(n_bits)
    hyperplanes = np.random.default_rng(SEED).standard_normal(
        (width, n_tables * n_bits)
    )

    @F.pandas_udf("array<bigint>")
    def assign_buckets(features: pd.Series) -> pd.Series:
        bits = (np.stack(features.to_numpy()) @ hyperplanes > 0).reshape(
            -1, n_tables, n_bits
        )
        return pd.Series(
            list(bits @ (1 << np.arange(n_bits)) + (np.arange(n_tables) << n_bits))
        )

    return assign_buckets


def _compute_bucket_sizes(hashed: DataFrame, tile_rows: int) -> DataFrame:
    """Count the rows, candidate pairs, reference tiles and query shards of each bucket."""
    n_references, n_queries = (
        F.count_if(F.col("label") == label) for label in (PLUGIN_LABEL, ORDINARY_LABEL)
    )
    return (
        hashed.select("label", F.explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("n_rows"),
            (n_references.cast("double") * n_queries).alias("n_pairs"),
            F.greatest(F.ceil(n_references / tile_rows), F.lit(1)).alias("n_tiles"),
            F.greatest(F.ceil(n_queries / tile_rows), F.lit(1)).alias("n_shards"),
        )
    )


def _search_buckets(
    hashed: DataFrame,
    oversized_buckets: DataFrame,
    tiles: range,
    n_calls: int,
    min_similarity: float,
) -> DataFrame:
    """Find the best match for each ordinary session within the given tiles of its buckets."""
    bucketed = (
        hashed.select(
            *SESSION_KEY, "label", "features", F.explode("buckets").alias("bucket")
        )
        .join(oversized_buckets, "bucket", "left")
        .fillna(1, ["n_tiles", "n_shards"])
        .where(F.col("n_tiles") > tiles.start)
    )
    session_hash = F.xxhash64(*SESSION_KEY)
    last_tile = F.least("n_tiles", F.lit(tiles.stop)) - 1
    queries = bucketed.where(F.col("label") == ORDINARY_LABEL).withColumns(
        {
            "tile": F.explode(F.sequence(F.lit(tiles.start), last_tile)),
            "shard": F.pmod(session_hash, "n_shards"),
        }
    )
    references = (
        bucketed.where(F.col("label") == PLUGIN_LABEL)
        .withColumn("tile", F.pmod(session_hash, "n_tiles"))
        .where(F.col("tile").between(tiles.start, last_tile))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1)))
    )

    cell_id = F.xxhash64("bucket", "tile", "shard")
    columns = [*SESSION_KEY, "features"]
    call_id = F.pmod(cell_id, F.lit(n_calls * len(tiles)))
    # Both sides derive from one DataFrame, so re-alias their columns to disambiguate the cogroup.
    left, right = (
        side.select(*columns, cell_id, call_id)
        .toDF(*columns, "cell", "call")
        .groupBy("call")
        for side in (queries, references)
    )
    return (
        left.cogroup(right)
        .applyInArrow(
            lambda query_batch, ref_batch: _find_best_matches(
                query_batch, ref_batch, min_similarity
            ),
            _MATCH_SCHEMA,
        )
        .groupBy(*SESSION_KEY)
        .agg(F.max(F.struct("similarity", "match_player", "match_d")).alias("best"))
        .select(*SESSION_KEY, "best.match_player", "best.match_d", "best.similarity")
    )


def _find_best_matches(
    queries: pa.Table, references: pa.Table, min_similarity: float
) -> pa.Table:
    """Match each query to the most similar reference from another player in the same ``cell``.

    Matches below ``min_similarity`` are dropped.
    """
    left = _to_feature_matrix(queries)
    right = _to_feature_matrix(references)
    player_names = pa.concat_tables([queries, references], promote_options="default")[
        "player"
    ]
    player_codes = player_names.combine_chunks().dictionary_encode().indices.to_numpy()
    queries_by_cell, references_by_cell = (
        side.select(["cell"]).to_pandas().groupby("cell").indices
        for side in (queries, references)
    )

    best_idx = np.zeros(len(left), int)
    similarity = np.full(len(left), -np.inf)
    for cell_id in queries_by_cell.keys() & references_by_cell.keys():
        rows = queries_by_cell[cell_id]
        columns = references_by_cell[cell_id]
        scores = left[rows] @ right[columns].T
        scores[player_codes[rows, None] == player_codes[len(left) + columns]] = -np.inf
        best_idx[rows], similarity[rows] = columns[scores.argmax(axis=1)], scores.max(
            axis=1
        )

    matched_idx = np.flatnonzero(similarity >= min_similarity)
    matches = queries.select(SESSION_KEY).take(matched_idx)
    for name in SESSION_KEY:
        matches = matches.append_column(
            f"match_{name}", references[name].take(best_idx[matched_idx])
        )
    return matches.append_column("similarity", pa.array(similarity[matched_idx]))
