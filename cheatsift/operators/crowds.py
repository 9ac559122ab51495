"""Links between players who repeatedly log in with the same crowds, without enumerating pairs.

A crowd is a large group of players who log in to one server in the same second. Two optimisations
avoid materializing its pairs as rows. First, players in exactly the same crowds form a *cohort*,
represented by its minimum player, the *leader*. Second, cohorts are partitioned into *blocks*, and
two blocks that share a crowd form a *tile*. A task reduces a tile to one count and one edge per
cohort.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cheatsift.operators.components import find_local_components
from cheatsift.operators.skew import join_lookup
from cheatsift.runtime import materialize, union_all

# Logins that match on these columns are simultaneous.
MOMENT = ["server", "d", "ms"]

BLOCK_COHORTS = 2048


def find_crowd_links(
    crowd_logins: DataFrame, min_dates: int
) -> tuple[DataFrame, DataFrame]:
    """Return link counts and connecting edges for players sharing crowds on ``min_dates``+ dates.

    ``crowd_logins`` has one row per ``player`` and crowd.
    """
    members, cohorts = _build_cohorts(crowd_logins, min_dates)
    cohort_blocks = cohorts.select("leader", "size", "block")
    cohort_logins = materialize(
        crowd_logins.withColumnRenamed("player", "leader").join(cohort_blocks, "leader")
    )
    crowd_blocks = cohort_logins.select(
        *MOMENT, F.col("block").alias("other")
    ).distinct()
    tile_keys = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    contacts = materialize(
        join_lookup(cohort_logins, crowd_blocks, MOMENT)
        .withColumns(tile_keys)
        .groupBy(*tile_keys)
        .applyInPandas(
            lambda pdf: _reduce_tile(pdf, min_dates),
            "leader string, n bigint, contact string",
        )
    )

    # Every cohort links to itself, so subtract 1 to exclude the player's self-link.
    totals = contacts.groupBy("leader").agg((F.sum("n") - 1).alias("n_links"))
    per_cohort = cohorts.join(totals, "leader").select("cohort", "leader", "n_links")
    players = join_lookup(members, per_cohort, ["cohort"])
    edges = [players["player", "leader"], contacts["leader", "contact"]]
    return players.select("player", "n_links"), union_all(
        df.toDF("a", "b") for df in edges
    )


def _build_cohorts(
    crowd_logins: DataFrame, min_dates: int
) -> tuple[DataFrame, DataFrame]:
    """Return the players in crowds on at least ``min_dates`` dates, and their cohorts.

    Each cohort has a ``size`` and a ``block``, and is identified by a 128-bit hash of its crowds.
    Sorting by MinHash places cohorts with similar crowds in the same blocks.
    """
    hashes = [F.xxhash64(F.lit(salt), *MOMENT) for salt in (1, 2)]
    members = materialize(
        crowd_logins.groupBy("player")
        .agg(
            F.array(*map(F.bit_xor, hashes)).alias("cohort"),
            F.min(hashes[0]).alias("min_hash"),
            F.count_distinct("d").alias("n_dates"),
        )
        .where(F.col("n_dates") >= min_dates)
    )
    cohorts = materialize(
        members.groupBy("cohort", "min_hash")
        .agg(F.min("player").alias("leader"), F.count("*").alias("size"))
        .orderBy("min_hash", "leader")
        .withColumn(
            "block", F.expr(f"monotonically_increasing_id() DIV {BLOCK_COHORTS}")
        )
    )
    return members, cohorts


def _reduce_tile(logins: pd.DataFrame, min_dates: int) -> pd.DataFrame:
    """Return each linked ``leader`` with its linked player count ``n`` and component minimum."""
    logins = logins.assign(seat=pd.factorize(logins["leader"], sort=True)[0])
    cohorts = logins.drop_duplicates("seat").sort_values("seat")
    n_dates = np.zeros((len(cohorts), len(cohorts)), np.uint16)
    for _, daily_logins in logins.groupby("d"):
        cooccurs = np.zeros(n_dates.shape, bool)
        for _, indexes in daily_logins.groupby(["server", "ms"])["seat"]:
            cooccurs[np.ix_(indexes, indexes)] = True
        n_dates += cooccurs

    in_tile = cohorts["other"].to_numpy()[:, None] == cohorts["block"].to_numpy()
    adjacency = in_tile & (n_dates >= min_dates)
    leaders = cohorts["leader"].to_numpy()
    n = np.einsum("ij,j", adjacency, cohorts["size"])
    result = pd.DataFrame(
        {
            "leader": leaders,
            "n": n,
            "contact": leaders[find_local_components(adjacency)],
        }
    )
    return result[n > 0]
