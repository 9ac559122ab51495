"""Detect account farms: accounts that repeatedly log in to the same server in the same second.

Two players are linked if they share such a login group on enough dates. Pairs are enumerated for
small groups (parties). Large groups (crowds), such as after a server restart, may contain a large
share of all players, so their links are counted without enumeration. The combined result is exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cheatsift.operators.components import find_connected_components
from cheatsift.operators.crowds import MOMENT, find_crowd_links
from cheatsift.operators.skew import join_lookup
from cheatsift.runtime import materialize, union_all


def find_login_rings(
    logins: DataFrame, plugin_list: DataFrame, min_dates: int = 3, max_party: int = 16
) -> DataFrame:
    """Assign each linked player to a ring, a connected component identified by its minimum player.

    ``max_party`` only controls how a login group is processed and never changes the result.
    """
    valid_logins = logins.where(F.col("player") != "")
    distinct_logins = materialize(valid_logins.select("player", *MOMENT).distinct())
    link_counts, edges = _build_links(distinct_logins, min_dates, max_party)

    plugin_players = plugin_list.select(
        "player", F.lit(True).alias("listed")
    ).distinct()
    members = materialize(
        link_counts.groupBy("player")
        .agg(F.sum("n_links").alias("n_links"))
        .where(F.col("n_links") > 0)
        .join(
            find_connected_components(edges).withColumnRenamed("node", "player"),
            "player",
            "left",
        )
        .join(plugin_players, "player", "left")
        .withColumn("ring", F.coalesce("root", "player"))
    )
    rings = members.groupBy("ring").agg(
        F.count("*").alias("ring_size"), F.count("listed").alias("n_listed")
    )
    return join_lookup(members, rings, ["ring"]).select(
        "player", "ring", "ring_size", "n_links", "n_listed"
    )


def _build_links(
    logins: DataFrame, min_dates: int, max_party: int
) -> tuple[DataFrame, DataFrame]:
    """Return partial link counts per player, and edges whose connected components are the rings."""
    small_groups, large_groups = _split_login_groups_by_size(logins, max_party)
    cooccurrences = (
        small_groups.withColumn("a", F.explode("players"))
        .select(
            "a", F.explode("players").alias("b"), "d", F.lit(False).alias("in_crowd")
        )
        .where(F.col("a") < F.col("b"))
    )
    link_counts, edges = [], []
    if not large_groups.isEmpty():
        large_group_logins = materialize(
            join_lookup(logins, large_groups, MOMENT, "left_semi")
        )
        cooccurrences = cooccurrences.unionByName(
            _find_shared_large_groups(cooccurrences, large_group_logins)
        )
        large_group_counts, large_group_edges = find_crowd_links(
            large_group_logins, min_dates
        )
        link_counts.append(large_group_counts)
        edges.append(large_group_edges)

    # Exclude pairs linked by large groups alone, which were already counted above.
    pairs = materialize(
        cooccurrences.groupBy("a", "b", "d")
        .agg(F.bool_or("in_crowd").alias("in_crowd"))
        .groupBy("a", "b")
        .agg(
            ((F.count("*") >= min_dates) & (F.count_if("in_crowd") < min_dates)).alias(
                "new_link"
            )
        )
        .where("new_link")
        .select("a", "b")
    )
    endpoints = pairs.select(
        F.explode(F.array("a", "b")).alias("player"), F.lit(1).alias("n_links")
    )
    return union_all([endpoints, *link_counts]), union_all([pairs, *edges])


def _split_login_groups_by_size(
    logins: DataFrame, max_party: int
) -> tuple[DataFrame, DataFrame]:
    """Return small shared login groups with their ``players``, and the keys of the large groups.

    ``max_party + 1`` rows are enough to identify a large group, and Spark applies that window
    limit before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*MOMENT).orderBy("player"))
    login_groups = materialize(
        logins.withColumn("arrival", row_number)
        .where(F.col("arrival") <= max_party + 1)
        .groupBy(*MOMENT)
        .agg(F.collect_list("player").alias("players"))
        .where(F.size("players") > 1)
    )
    is_small = F.size("players") <= max_party
    return login_groups.where(is_small), login_groups.where(~is_small).select(*MOMENT)


def _find_shared_large_groups(
    cooccurrences: DataFrame, large_group_logins: DataFrame
) -> DataFrame:
    """Find the large groups shared by pairs that also co-occur in a small group.

    The join starts from the player who is in fewer large groups, to limit fan-out.
    """
    group_counts = large_group_logins.groupBy("player").count()
    pairs = cooccurrences.select("a", "b").distinct()
    for endpoint in ("a", "b"):
        pairs = join_lookup(
            pairs, group_counts.toDF(endpoint, f"n_{endpoint}"), [endpoint]
        )
    a = F.col("a")
    b = F.col("b")
    a_has_fewer_groups = F.col("n_a") <= F.col("n_b")
    return (
        pairs.withColumn("player", F.when(a_has_fewer_groups, a).otherwise(b))
        .join(large_group_logins, "player")
        .withColumn("player", F.when(a_has_fewer_groups, b).otherwise(a))
        .join(large_group_logins, ["player", *MOMENT], "left_semi")
        .select("a", "b", "d", F.lit(True).alias("in_crowd"))
    )
