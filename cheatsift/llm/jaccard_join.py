"""Self-join a corpus on the Jaccard similarity of word n-grams, using MinHash LSH.

1. Exact duplicates (the same words in the same order) are reduced to one representative.
2. Representatives are shuffled by band hash. Those that share a bucket become candidates.
3. Candidates are grouped into families by the minimum document ID across their buckets. Each family
   is one block, or several if it is too large for one task.
4. In a large family, the members close to the consensus n-gram set are guaranteed to match each
   other. They form a clique, whose links are counted without pairwise comparison.
5. Every other pair of blocks that share a bucket, including a block paired with itself, forms a
   tile. Each tile receives the relevant texts and compares their full n-gram sets in one matrix
   multiplication.
6. Each tile emits one row per member, with its link count and the minimum ID in its local
   component. Connected components then merges these rows into clusters.

Each candidate pair therefore belongs to exactly one clique or tile. Bucket sizes are not capped,
and pairs are never materialized as rows.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cheatsift.llm.arrays import to_list_array
from cheatsift.llm.batches import to_struct_array, summary_udf
from cheatsift.llm.corpus import text_or_empty, with_row_struct
from cheatsift.llm.minhash import (
    Banding,
    band_hashes,
    choose_banding,
    jaccard_matrix,
    majority_ngrams,
    ngram_hashes,
)
from cheatsift.operators.components import (
    find_connected_components,
    find_local_components,
)
from cheatsift.operators.skew import join_lookup
from cheatsift.runtime import materialize, materialize_as_parquet

# Approximate upper limits on the number of n-grams and texts per block.
BLOCK_NGRAMS = 2**19
BLOCK_TEXTS = 2**9

_SKETCH = "struct<digest: binary, n_grams: bigint, buckets: array<bigint>>"


def cluster_near_duplicates(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 256,
) -> DataFrame:
    """Cluster near-duplicates, returning one row per ``doc_id`` with ``class_id`` and ``n_links``.

    Two documents are linked if their sets of ``n_words``-grams, after ASCII lowercasing, have a
    Jaccard similarity of at least ``threshold``. ``n_links`` counts a document's matches, including
    exact duplicates. ``class_id`` is the minimum ID in its connected component. A pair exactly at
    the threshold is found with probability ``recall``, using up to ``max_hashes`` MinHash values.
    More similar pairs are found with higher probability.

    Texts are never truncated. A text shorter than ``n_words`` is a single n-gram, so null, empty
    and blank texts are exact duplicates. Rows with a null ID are dropped. Rows that share an ID are
    one document, represented by the text with the smallest hash. Other columns are ignored, and
    empty input produces empty output.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("text_hash"),
        text_or_empty("text").alias("text"),
    )
    sketches = _compute_sketches(
        texts, n_words, choose_banding(threshold, recall, max_hashes)
    )
    representatives = _deduplicate_sketches(sketches)
    candidates = _assign_blocks(
        _find_candidates(representatives, texts), n_words, threshold
    )
    tiles = _replicate_to_tiles(candidates).groupBy("low_block", "high_block")
    tile_matches = tiles.applyInArrow(
        lambda tile: _verify_tile(tile, n_words, threshold),
        "original bigint, n_near bigint, least bigint",
    )
    verified = materialize(tile_matches.unionByName(_count_clique_links(candidates)))

    roots = find_connected_components(
        verified.selectExpr("original AS a", "least AS b")
    )
    clusters = (
        representatives.select("digest", F.col("doc_id").alias("original"), "n_copies")
        .join(
            verified.groupBy("original").agg(F.sum("n_near").alias("n_near")),
            "original",
            "left",
        )
        .join(roots.withColumnRenamed("node", "original"), "original", "left")
        .select(
            "digest",
            F.coalesce("root", "original").alias("class_id"),
            (F.col("n_copies") - 1 + F.coalesce("n_near", F.lit(0))).alias("n_links"),
        )
    )
    return join_lookup(sketches.select("doc_id", "digest"), clusters, ["digest"]).drop(
        "digest"
    )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the full row with the minimum ID in each cluster from ``cluster_near_duplicates``.

    Ties go to the row whose JSON encoding sorts first. All rows with a null ID are kept.
    """
    clusters = cluster_near_duplicates(docs, n_words, threshold)
    canonical_ids = clusters.where(F.col("doc_id") == F.col("class_id")).select(
        "doc_id"
    )
    canonical_docs = with_row_struct(docs, "doc_id").join(
        canonical_ids, "doc_id", "left_semi"
    )
    deduplicated = canonical_docs.groupBy("doc_id").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return deduplicated.select("row.*").union(docs.where(F.col("doc_id").isNull()))


def _compute_sketches(texts: DataFrame, n_words: int, banding: Banding) -> DataFrame:
    """Compute ``text_hash``, the word-sequence ``digest``, ``n_grams`` and ``buckets`` per ID."""
    sketch = summary_udf(partial(_sketch_batch, n_words, banding), _SKETCH)("text")
    sketches = texts.select(
        "doc_id", F.struct("text_hash", sketch.alias("sketch")).alias("text")
    )
    deduplicated = sketches.groupBy("doc_id").agg(F.min("text").alias("text"))
    return materialize(deduplicated.select("doc_id", "text.text_hash", "text.sketch.*"))


def _sketch_batch(n_words: int, banding: Banding, texts: pa.Array) -> pa.Array:
    ngrams, offsets = ngram_hashes(texts, n_words)
    buckets = band_hashes(ngrams, offsets, banding).view(np.int64)
    return to_struct_array(
        digest=[
            xxhash.xxh3_128_digest(ngrams[start:end])
            for start, end in pairwise(offsets)
        ],
        n_grams=np.diff(offsets),
        buckets=to_list_array(
            buckets.ravel(), np.arange(len(offsets)) * banding.n_bands
        ),
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Keep the sketch with the minimum ID per digest, and add the group size as ``n_copies``."""
    first = F.min(F.struct("doc_id", "text_hash", "n_grams", "buckets")).alias("first")
    groups = sketches.groupBy("digest").agg(first, F.count("*").alias("n_copies"))
    return materialize(groups.select("digest", "first.*", "n_copies"))


def _find_candidates(representatives: DataFrame, texts: DataFrame) -> DataFrame:
    """Return representatives that share LSH ``buckets``, with their ``family`` and ``text``."""
    entries = representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("n")
    )
    candidates = (
        join_lookup(entries, bucket_stats.where(F.col("n") > 1).drop("n"), ["bucket"])
        .groupBy("doc_id")
        .agg(F.min("least").alias("family"), F.collect_list("bucket").alias("buckets"))
        .join(representatives.drop("digest", "buckets"), "doc_id")
    )
    join_keys = ["doc_id", "text_hash"]
    return materialize_as_parquet(
        candidates.join(texts, join_keys).dropDuplicates(join_keys), "candidates"
    )


def _assign_blocks(candidates: DataFrame, n_words: int, threshold: float) -> DataFrame:
    """Add each candidate's ``block`` and ``clique`` (null if it is not in a clique)."""
    weight = F.greatest("n_grams", F.lit(BLOCK_NGRAMS // BLOCK_TEXTS))
    n_blocks = F.ceil(F.sum(weight) / BLOCK_NGRAMS).alias("n_blocks")
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("n_blocks", F.lit(1)))

    def find_large_groups(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(n_blocks).where(F.col("n_blocks") > 1)

    def compute_consensus(sample: pa.Table) -> pa.Table:
        consensus_ngrams = majority_ngrams(
            *ngram_hashes(sample["text"].combine_chunks(), n_words)
        )
        return pa.table(
            {"family": sample["family"][:1], "consensus": [consensus_ngrams.tobytes()]}
        )

    samples = join_lookup(
        candidates, find_large_groups(candidates, "family"), ["family"]
    ).where(salt == 0)
    consensus = samples.groupBy("family").applyInArrow(
        compute_consensus, "family bigint, consensus binary"
    )
    is_close = summary_udf(
        partial(_is_close_to_consensus, n_words, threshold), "boolean"
    )
    flagged = join_lookup(candidates, consensus, ["family"], "left")
    flagged = flagged.withColumn("close", is_close(F.struct("text", "consensus")))
    flagged = materialize_as_parquet(flagged.drop("consensus"), "families")

    group_cols = ["family", "close"]
    return join_lookup(
        flagged, find_large_groups(flagged, *group_cols), group_cols, "left"
    ).withColumns(
        {
            "block": F.xxhash64(*group_cols, salt),
            "clique": F.when(F.col("close"), F.col("family")),
        }
    )


def _is_close_to_consensus(
    n_words: int, threshold: float, rows: pa.StructArray
) -> pa.Array:
    """Flag texts close enough to their consensus that any two of them are guaranteed to match.

    Two sets missing ``a`` and ``b`` consensus n-grams, with ``c`` and ``d`` extra n-grams, have a
    similarity of at least (size - a - b) / (size + c + d). Each text may use half of the deviation
    this bound allows. Texts without a consensus are not flagged.
    """
    ngrams, offsets = ngram_hashes(rows.field("text"), n_words)
    is_close = np.zeros(len(rows), bool)
    for i, consensus in enumerate(rows.field("consensus").to_pylist()):
        if consensus:
            consensus_ngrams = np.frombuffer(consensus, np.uint64)
            doc_ngrams = np.unique(ngrams[offsets[i] : offsets[i + 1]])
            n_shared = len(
                np.intersect1d(doc_ngrams, consensus_ngrams, assume_unique=True)
            )
            n_missing = len(consensus_ngrams) - n_shared
            n_extra = len(doc_ngrams) - n_shared
            is_close[i] = (len(consensus_ngrams) - 2 * n_missing) / (
                len(consensus_ngrams) + 2 * n_extra
            ) >= threshold
    return pa.array(is_close)


def _count_clique_links(candidates: DataFrame) -> DataFrame:
    members = candidates.select("doc_id", "n_copies", "clique").dropna()
    aggregates = F.sum("n_copies").alias("n_all"), F.min("doc_id").alias("least")
    with_totals = join_lookup(
        members, members.groupBy("clique").agg(*aggregates), ["clique"]
    )
    return with_totals.selectExpr(
        "doc_id AS original", "n_all - n_copies AS n_near", "least"
    )


def _replicate_to_tiles(candidates: DataFrame) -> DataFrame:
    """Replicate each candidate once per block it shares a bucket with, excluding its own clique.

    Candidates are first joined to the groups (``circle``) in each bucket, where a group is a whole
    clique or a single non-clique block. This avoids fan-out over the blocks of their own clique.
    """
    group_id = (
        F.when(F.col("close"), F.xxhash64("clique"))
        .otherwise(F.col("block"))
        .alias("circle")
    )
    bucket = F.explode("buckets").alias("at")
    entries = candidates.select("doc_id", "close", "block", group_id, bucket)
    bucket_blocks = materialize(
        entries.selectExpr("at", "circle AS met", "block AS other").distinct()
    )
    collisions = join_lookup(
        entries, bucket_blocks.select("at", "met").distinct(), ["at"]
    )
    collisions = join_lookup(
        collisions.where("NOT (close AND met = circle)"), bucket_blocks, ["at", "met"]
    )
    target_blocks = collisions.select("doc_id", "other").distinct()
    return target_blocks.join(
        candidates["doc_id", "block", "n_copies", "text"], "doc_id"
    ).withColumns(
        {
            "low_block": F.least("block", "other"),
            "high_block": F.greatest("block", "other"),
        }
    )


def _verify_tile(tile: pa.Table, n_words: int, threshold: float) -> pa.Table:
    """Return each linked document in a tile with its link count and its component's minimum ID."""
    tile = tile.sort_by("doc_id")
    adjacency = (
        jaccard_matrix(*ngram_hashes(tile["text"].combine_chunks(), n_words))
        >= threshold
    )
    adjacency &= tile["other"].to_numpy()[:, None] == tile["block"].to_numpy()
    np.fill_diagonal(adjacency, False)
    doc_ids = tile["doc_id"].to_numpy()
    n_near = adjacency @ tile["n_copies"].to_numpy()
    columns = {
        "original": doc_ids,
        "n_near": n_near,
        "least": doc_ids[find_local_components(adjacency)],
    }
    return pa.table(columns).filter(n_near > 0)
