"""Risk propagation from known plugin users to the accounts they interact with.

Farming accounts transfer their gains to accounts whose own activity looks normal. Those recipients
stand out by their personalised PageRank on the contact graph, seeded with known plugin users.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cheatsift.functions import log_line
from cheatsift.functions.scalars import strip
from cheatsift.operators.catalog import Catalog
from cheatsift.operators.parsing import parse_events, parse_events_for_ops
from cheatsift.operators.skew import join_lookup, salted_join
from cheatsift.runtime import fits_broadcast, materialize, union_all


def compute_contact_risks(
    log: DataFrame,
    catalog: Catalog,
    plugin_list: DataFrame,
    follow: float = 0.85,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Compute each account's contact counts (``n_out``, ``n_in``) and personalised PageRank.

    An account is a player who has logged in. Each of its events counts as a contact with every
    other account in the line's arguments. ``follow`` is the damping factor: the probability of
    following a contact rather than teleporting to a ``listed`` account. The L1 error of ``risk`` is
    at most ``tolerance``. The result is empty if no account is listed.
    """
    logins = parse_events_for_ops(log, catalog, [catalog.log_format.login_op])
    players = materialize(
        logins.where(F.col("player") != "").select("player").distinct()
    )
    contacts = materialize(_count_contacts(parse_events(log, catalog), players))

    listed = players.join(plugin_list, "player", "left_semi").withColumn(
        "listed", F.lit(True)
    )
    outgoing = contacts.selectExpr("player", "n AS n_out")
    incoming = contacts.selectExpr("partner AS player", "n AS n_in")
    accounts = materialize(
        union_all([players, listed, outgoing, incoming])
        .groupBy("player")
        .agg(
            (F.count("listed") > 0).alias("listed"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in ("n_out", "n_in")),
        )
    )
    return _run_pagerank(accounts, contacts, follow, tolerance)


def _count_contacts(events: DataFrame, players: DataFrame) -> DataFrame:
    """Count mentions (``n``) per ``player`` and ``partner``, where both are in ``players``."""
    mentioned = F.explode(
        F.array_distinct(F.transform(log_line.argument_fields(), strip))
    )
    mentions = events.select("player", mentioned.alias("partner")).where(
        "partner != player"
    )
    if fits_broadcast(players):
        # Most arguments are not accounts, so filter them out before the shuffle.
        mentions = mentions.join(
            F.broadcast(players.toDF("partner")), "partner", "left_semi"
        )
    pairs = materialize(
        mentions.groupBy("player", "partner").agg(F.count("*").alias("n"))
    )
    for join_key in ("partner", "player"):
        pairs = join_lookup(pairs, players.toDF(join_key), [join_key], "left_semi")
    return pairs


def _run_pagerank(
    accounts: DataFrame, contacts: DataFrame, follow: float, tolerance: float
) -> DataFrame:
    """Run personalised PageRank by power iteration.

    Each iteration shrinks the error by a factor of ``follow``, so the latest delta bounds the
    remaining error.
    """
    n_listed = accounts.where("listed").count()
    if not n_listed:
        return accounts.limit(0).withColumn("risk", F.lit(0.0))

    risk = F.col("risk")
    teleport_weight = F.when(F.col("listed"), 1 / n_listed).otherwise(0.0)
    ranks = accounts.withColumns({"risk": teleport_weight, "before": F.lit(math.inf)})
    can_broadcast = fits_broadcast(accounts)
    while True:
        delta, non_dangling_mass = ranks.agg(
            F.sum(F.abs(risk - F.col("before"))), F.sum(risk * F.signum("n_out"))
        ).first()
        if delta * follow / (1 - follow) <= tolerance:
            return ranks.drop("before")

        per_contact = F.try_divide(follow * risk, "n_out").alias("per_contact")
        senders = ranks.where(risk * F.col("n_out") > 0).select("player", per_contact)
        if can_broadcast:
            active_edges = contacts.join(F.broadcast(senders), "player")
        else:
            active_edges = salted_join(contacts, senders, ["player"])
        contributions = active_edges.selectExpr(
            "partner AS player", "n * per_contact AS risk"
        )
        teleports = ranks.withColumns(
            {"before": risk, "risk": (1 - follow * non_dangling_mass) * teleport_weight}
        )
        passthrough_cols = (
            F.max(name).alias(name) for name in ("listed", "n_out", "n_in", "before")
        )
        grouped = union_all([teleports, contributions]).groupBy("player")
        ranks = materialize(grouped.agg(*passthrough_cols, F.sum(risk).alias("risk")))
