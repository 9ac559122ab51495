"""Exact statistics of each op's hourly rate over all usable sessions.

Rates are sparse. Zeros are included in every statistic, but their count is derived from the session
count instead of being expanded into rows. Input ``sessions`` must be usable and have ``counts`` as
an array or a map.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cheatsift.conventions import ORDINARY_LABEL, PLUGIN_LABEL, SESSION_KEY
from cheatsift.functions.scalars import percentile_position
from cheatsift.operators.catalog import Catalog
from cheatsift.operators.features import (
    compute_action_rates,
    comparable_rate,
    count_labels,
)
from cheatsift.operators.moments import compute_pairwise_moments
from cheatsift.operators.ordered import with_running_totals
from cheatsift.runtime import materialize, union_all

_SIDE_LABELS = {"plugin": PLUGIN_LABEL, "ordinary": ORDINARY_LABEL}


def _compute_distribution(
    rates: DataFrame, catalog: Catalog, sizes: dict[str, int]
) -> DataFrame:
    """Compute the frequency and cumulative frequency of each value, including 0, per slot and side.

    ``rates`` has ``slot``, ``side`` and ``value`` columns, and ``sizes`` maps each side to its sample
    size per slot. ``<side>`` counts the values equal to the row's value, and ``<side>_running``
    those less than or equal to it.
    """
    zeros = catalog.table.select("slot", F.lit(0.0).alias("value"))
    histogram = (
        union_all([rates.select("slot", "side", "value"), zeros])
        .groupBy("slot", "value")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in sizes))
    )
    count_cols = []
    for side, size in sizes.items():
        implicit_zeros = size - F.col(f"{side}_total")
        count_cols.append(
            (
                F.col(side) + F.when(F.col("value") == 0, implicit_zeros).otherwise(0)
            ).alias(side)
        )
        count_cols.append(
            (F.col(f"{side}_running") + implicit_zeros).alias(f"{side}_running")
        )
    cumulative = with_running_totals(histogram, ["slot"], ["value"], list(sizes))
    return cumulative.select("slot", "value", *count_cols)


def _explode_rates_by_label(sessions: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return one row per non-zero rate of the labelled sessions, and the session count per side."""
    required_cols = [*SESSION_KEY, "label", "online_s", "duration_h", "counts"]
    sessions = materialize(sessions.select(required_cols))
    label_counts = count_labels(sessions)
    rates = compute_action_rates(sessions).withColumns(
        {
            "side": F.when(F.col("label") == PLUGIN_LABEL, "plugin").otherwise(
                "ordinary"
            ),
            "value": comparable_rate(F.col("cnt")),
        }
    )
    return rates, {side: label_counts[label] for side, label in _SIDE_LABELS.items()}


def _value_at(side: str, position: Column | int) -> Column:
    """Aggregate a distribution to the side's value at a 1-based position in ascending order."""
    return F.min(F.when(F.col(f"{side}_running") >= position, F.col("value")))


def _bigint_literal(value: int) -> Column:
    return F.lit(value).cast("bigint")


def compute_class_profile(sessions: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute the mean, standard deviation, median and maximum rate per op and observed label."""
    rates, sizes = _explode_rates_by_label(sessions)

    def build_median_struct(side: str) -> Column:
        n = sizes[side]
        return F.struct(
            F.lit(_SIDE_LABELS[side]).alias("label"),
            _bigint_literal(n).alias("n_sessions"),
            ((_value_at(side, (n + 1) // 2) + _value_at(side, n // 2 + 1)) / 2).alias(
                "median"
            ),
        )

    medians = (
        _compute_distribution(rates, catalog, sizes)
        .groupBy("slot")
        .agg(F.array(*map(build_median_struct, sizes)).alias("sides"))
        .select("slot", F.inline("sides"))
        .where(F.col("n_sessions") > 0)
    )
    nonzero_stats = rates.groupBy("slot", "label").agg(
        F.count("*").alias("n_active"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
        F.max("value").alias("max_rate"),
    )

    density = F.col("n_active") / F.col("n_sessions")
    mean = F.col("mean")
    variance_with_zeros = (
        density * F.col("variance") + density * (1 - density) * mean * mean
    )
    return catalog.name_slots(
        medians.join(nonzero_stats, ["slot", "label"], "left").fillna(0)
    ).select(
        "op",
        "label",
        "n_sessions",
        "n_active",
        (density * mean).alias("mean_rate"),
        F.sqrt(variance_with_zeros).alias("stddev_rate"),
        F.col("median").alias("median_rate"),
        "max_rate",
    )


def compute_class_separation(sessions: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute each op's AUC: the probability that a plugin session's rate exceeds an ordinary one's.

    Ties count as 0.5. Uses the rank-based Mann-Whitney U statistic to avoid enumerating pairs.
    """
    rates, sizes = _explode_rates_by_label(sessions)
    wins = F.col("plugin") * (F.col("ordinary_running") - F.col("ordinary") / 2)
    n_pairs = float(sizes["plugin"] * sizes["ordinary"])
    per_slot = (
        _compute_distribution(rates, catalog, sizes)
        .groupBy("slot")
        .agg(F.sum(wins).alias("wins"))
    )
    return catalog.name_slots(per_slot).select(
        "op",
        _bigint_literal(sizes["plugin"]).alias("n_plugin"),
        _bigint_literal(sizes["ordinary"]).alias("n_ordinary"),
        F.try_divide("wins", F.lit(n_pairs)).alias("plugin_auc"),
    )


def find_outlier_sessions(
    sessions: DataFrame, catalog: Catalog, percentile: int = 99, min_ops: int = 3
) -> DataFrame:
    """Find sessions that exceed the ordinary sessions' rate percentile in at least ``min_ops`` ops."""
    rates, sizes = _explode_rates_by_label(sessions)
    n_ordinary = sizes["ordinary"]
    thresholds = (
        _compute_distribution(
            rates.where(F.col("label") == ORDINARY_LABEL),
            catalog,
            {"ordinary": n_ordinary},
        )
        .where(F.col("ordinary") > 0)
        .groupBy("slot")
        .agg(
            _value_at(
                "ordinary", percentile_position(F.lit(n_ordinary), percentile)
            ).alias("limit")
        )
    )
    return (
        rates.join(catalog.hint(catalog.name_slots(thresholds)), "slot")
        .where(F.col("value") > F.col("limit"))
        .groupBy(*SESSION_KEY, "label")
        .agg(
            F.count("*").cast("int").alias("n_ops"),
            F.sort_array(F.collect_list("op")).alias("ops"),
        )
        .where(F.col("n_ops") >= min_ops)
    )


def compute_drift(
    sessions: DataFrame, baseline_examples: DataFrame, catalog: Catalog
) -> DataFrame:
    """Compute each op's Kolmogorov-Smirnov distance from stored sparse examples to current sessions.

    Values are rounded to six decimals so that text serialization error does not count as drift.
    """
    baseline = materialize(
        baseline_examples.select(F.arrays_zip("slots", "values").alias("cells"))
    )
    current = materialize(sessions.select("duration_h", "counts"))
    sizes = {"old": baseline.count(), "new": current.count()}
    rates = union_all(
        [
            baseline.select(
                F.inline("cells").alias("slot", "rate"), F.lit("old").alias("side")
            ),
            compute_action_rates(current).select(
                "slot", "rate", F.lit("new").alias("side")
            ),
        ]
    ).where(F.col("rate") > 0)

    def divide_by_size(side: str, total: Column) -> Column:
        return F.try_divide(total, F.lit(sizes[side]))

    cdf_diff = divide_by_size("old", F.col("old_running")) - divide_by_size(
        "new", F.col("new_running")
    )
    distances = (
        _compute_distribution(
            rates.withColumn("value", F.round("rate", 6)), catalog, sizes
        )
        .groupBy("slot")
        .agg(F.max(F.abs(cdf_diff)).alias("ks_distance"))
    )
    sums = rates.groupBy("slot").agg(
        *(
            F.sum(F.when(F.col("side") == side, F.col("rate"))).alias(side)
            for side in sizes
        )
    )
    return catalog.name_slots(distances.join(sums, "slot", "left")).select(
        "op",
        *(_bigint_literal(size).alias(f"n_{side}") for side, size in sizes.items()),
        *(
            divide_by_size(side, F.zeroifnull(side)).alias(f"mean_{side}")
            for side in sizes
        ),
        "ks_distance",
    )


def compute_correlations(sessions: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute the Pearson correlation of rates for each pair of ops. Requires dense ``counts``."""
    rates = materialize(
        sessions.select(F.transform("counts", comparable_rate).alias("rates"))
    )
    if first_row := rates.first():
        # Centre on an actual session so that a constant rate has a variance of exactly 0.
        moments = compute_pairwise_moments(
            rates, F.col("rates"), catalog.width, origin=first_row.rates
        )
    else:
        # On empty input, one zero vector still yields a row per pair, with no overlap or correlation.
        zeros = F.array_repeat(F.lit(0.0), catalog.width)
        moments = compute_pairwise_moments(
            rates.sparkSession.range(1), zeros, catalog.width
        )

    def comoment(x: str, y: str) -> Column:
        return F.col(f"sum_{x}{y}") - F.col(f"sum_{x}") * F.col(f"sum_{y}") / F.col("n")

    slot_pairs = moments.where(F.col("slot_a") < F.col("slot_b"))
    op_pairs = catalog.name_slots(
        catalog.name_slots(slot_pairs, "slot_a", "op_a"), "slot_b", "op_b"
    )
    denominator = F.sqrt(comoment("a", "a") * comoment("b", "b"))
    # Clamp to [-1, 1]; the numerator exceeds the denominator only through floating-point error.
    correlation = F.try_divide(
        comoment("a", "b"), F.greatest(denominator, F.abs(comoment("a", "b")))
    )
    return op_pairs.select(
        "op_a", "op_b", F.col("n_both").cast("bigint"), correlation.alias("correlation")
    )
