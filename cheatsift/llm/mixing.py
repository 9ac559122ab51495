"""Mix sources to target weights by entropy balancing (Hainmueller 2012), using only DataFrames.

Each document gets a sampling rate, its expected number of copies. The rates minimize relative
entropy from a baseline of 1, subject to each source meeting its token target and no rate exceeding
the cap. The dual problem has one variable per source, the exponential tilt, and its solution is

    rate = min(cap, exp(tilt * size)).

The dual's gradient is a source's expected tokens minus its target, and its Hessian is diagonal. A
Newton step is therefore one aggregation, and the tilts stay in a DataFrame for any number of
sources. Documents are pre-aggregated by source and size so that large sources do not cause skew.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cheatsift.llm.corpus import with_row_struct, word_count
from cheatsift.operators.ordered import with_running_totals
from cheatsift.operators.skew import join_lookup
from cheatsift.runtime import materialize

MAX_NEWTON_STEPS = 100
_CELLS_PER_TASK = 10**6
# Fractional rates use fixed-point millionths so that their sum is independent of row order.
_RATE_SCALE = 10**6


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.5,
    max_copies: int = 2,
    length_power: float = 1.0,
) -> DataFrame:
    """Compute the sampling rate and number of copies for each input row.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``rate``, ``copies`` and ``row``.

    Sizes are word counts. A budget of ``budget_share`` times the total size is allocated to sources
    in proportion to ``weights``, a table of ``source`` and ``weight``. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed to the other sources. Copy
    counts are deterministic and miss a source's target by at most half its longest document.

    Rates are tilted by size raised to ``length_power``. A power of 1 affects the fewest documents,
    longest first. A power of 0 gives each source a uniform rate, preserving its length distribution.

    Null is treated as a regular source. Sources without a positive weight and null or blank texts
    get no copies. Texts are never truncated. Rows with the same id, source and text all count and
    get the same number of copies, as if they were one long document. Ids may be null. Other columns
    are preserved in ``row`` regardless of name. Empty input produces an empty result.
    """
    key_cols = [
        _null_safe_key("doc_id", "id_key"),
        _null_safe_key("source", "source_key"),
    ]
    key_cols.append(F.xxhash64("doc_id", "text").alias("draw"))
    join_keys = ["id_key", "source_key", "draw"]
    doc_sizes = docs.select(*key_cols, word_count("text").alias("size"))
    unique_docs = materialize(
        doc_sizes.groupBy(*join_keys, "size").agg(F.sum("size").alias("tokens"))
    )

    size_factor = F.pow("size", F.lit(length_power))
    size_groups = unique_docs.where(F.col("size") > 0).groupBy(
        "source_key", size_factor.alias("lever")
    )
    size_groups = materialize(size_groups.agg(F.sum("tokens").alias("tokens")))
    n_partitions = size_groups.count() // _CELLS_PER_TASK + 1
    size_groups = size_groups.coalesce(n_partitions)
    sources = materialize(
        _join_source_weights(size_groups, weights).coalesce(n_partitions)
    )
    sources = _with_targets(sources, budget_share, max_copies)
    tilts = _solve_tilts(size_groups, sources, max_copies, n_partitions)

    rate = F.when(F.col("size") > 0, _tilted_rate(size_factor, max_copies)).otherwise(
        0.0
    )
    doc_rates = join_lookup(unique_docs, tilts, ["source_key"], "left").withColumn(
        "rate", rate
    )
    plan = _round_to_copies(doc_rates.fillna(0, ["source_size", "target"]))
    rows = with_row_struct(docs, "doc_id", *key_cols).join(plan, join_keys)
    return rows.select(
        "doc_id", "size", "source_size", "target", "rate", "copies", "row"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget_share: float = 1.5, max_copies: int = 2
) -> DataFrame:
    """Resample ``docs`` using the copy counts from ``plan_mix``, preserving all columns."""
    plan = plan_mix(docs, weights, budget_share, max_copies)
    copies = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return plan.select("row", copies).select("row.*")


def build_cyclic_weights(docs: DataFrame, pattern: list[float]) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the sources, in code point order, nulls last."""
    sources = docs.select("source").distinct().withColumn("n", F.lit(1))
    ranked_sources = with_running_totals(
        sources, [], [F.asc_nulls_last("source")], ["n"]
    )
    pattern_index = ((F.col("n_running") - 1) % len(pattern)).cast("int")
    return ranked_sources.select(
        "source", F.get(F.lit(pattern), pattern_index).alias("weight")
    )


def _null_safe_key(name: str, alias: str) -> Column:
    """Build a null-safe join key from a column."""
    return F.coalesce(
        F.concat(F.lit("="), F.col(name).cast("string")), F.lit("")
    ).alias(alias)


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so that the result is independent of row order."""
    return F.coalesce(F.sum(value.cast("decimal(38, 12)")).cast("double"), F.lit(0.0))


def _tilted_rate(size_factor: Column, max_copies: int) -> Column:
    """Return the capped sampling rate. A null tilt means a target of 0, so its rate is 0."""
    capped_rate = F.least(F.exp(F.col("tilt") * size_factor), F.lit(float(max_copies)))
    return F.when(F.col("tilt").isNotNull(), capped_rate).otherwise(0.0)


def _join_source_weights(size_groups: DataFrame, weights: DataFrame) -> DataFrame:
    sources = size_groups.groupBy("source_key").agg(
        F.sum("tokens").alias("source_size"),
        F.min("lever").alias("least_lever"),
        F.max("lever").alias("greatest_lever"),
        (_exact_sum(F.col("tokens") * F.col("lever")) / F.sum("tokens")).alias(
            "mean_lever"
        ),
    )
    weight = F.col("weight").cast("double")
    valid_weights = weights.where((weight > 0) & (weight < math.inf))
    weights = valid_weights.groupBy(_null_safe_key("source", "source_key")).agg(
        F.max(weight).alias("weight")
    )
    return sources.join(weights, "source_key", "left").fillna(0.0, "weight")


def _with_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Allocate token targets by weight, redistributing any excess to sources below their caps."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_copies)
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight >= cap
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            _exact_sum(F.col("source_size")),
            _exact_sum(F.when(is_capped, cap)),
            _exact_sum(F.when(~is_capped, weight)),
        ).first()
        next_estimate = (
            (budget_share * total_tokens - capped_tokens) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_estimate <= tokens_per_weight:
            return sources.withColumn(
                "target", F.least(weight * tokens_per_weight, cap)
            )
        tokens_per_weight = next_estimate


def _solve_tilts(
    size_groups: DataFrame, sources: DataFrame, max_copies: int, n_partitions: int
) -> DataFrame:
    """Solve for all tilts at once by Newton's method, bisecting if a step leaves the bracket."""
    target = F.col("target")
    tilt = F.col("tilt")
    residual = F.col("gap")
    log_ratio = F.log(target / F.col("source_size"))
    inner_bound = log_ratio / F.col("greatest_lever")
    outer_bound = log_ratio / F.col("least_lever")
    is_capped = target >= F.col("source_size") * max_copies
    source_cols = ["source_key", "source_size", "target"]
    state = sources.select(
        *source_cols,
        F.when(is_capped, outer_bound)
        .otherwise(log_ratio / F.col("mean_lever"))
        .alias("tilt"),
        F.least(inner_bound, outer_bound).alias("low"),
        F.greatest(inner_bound, outer_bound).alias("high"),
    )

    rate = _tilted_rate(F.col("lever"), max_copies)
    expected_tokens = F.col("tokens") * rate
    gradient = (_exact_sum(expected_tokens) - target).alias("gap")
    hessian = _exact_sum(
        F.when(rate < max_copies, expected_tokens * F.col("lever"))
    ).alias("slope")
    converged = F.abs(residual) <= F.greatest(target * 1e-12, F.lit(0.25))
    low = F.when(residual < 0, tilt).otherwise(F.col("low"))
    high = F.when(residual > 0, tilt).otherwise(F.col("high"))
    newton_tilt = tilt - F.try_divide(residual, "slope")
    next_tilt = F.when(converged, tilt).when(
        (newton_tilt > low) & (newton_tilt < high), newton_tilt
    )
    next_tilt = next_tilt.otherwise(F.signum(tilt) * F.sqrt(low * high))

    for _ in range(MAX_NEWTON_STEPS):
        derivatives = (
            size_groups.join(state, "source_key")
            .groupBy(*state.columns)
            .agg(gradient, hessian)
        )
        derivatives = materialize(derivatives.coalesce(n_partitions))
        if derivatives.where(~converged).isEmpty():
            return derivatives.select(*source_cols, "tilt")
        state = derivatives.select(
            *source_cols, next_tilt.alias("tilt"), low.alias("low"), high.alias("high")
        )
    raise ArithmeticError(f"The tilts did not converge in {MAX_NEWTON_STEPS} steps.")


def _round_to_copies(doc_rates: DataFrame) -> DataFrame:
    """Convert rates to copy counts by systematic rounding, longest document first in each source.

    A document gets an extra copy when the running sum of fractional rates crosses a half-integer.
    Each rounding error is therefore offset by the following documents, which are of similar size.
    """
    scaled_rate = F.round(F.col("rate") * _RATE_SCALE).cast("bigint")
    order = [F.desc("tokens"), "draw", "id_key"]
    doc_rates = doc_rates.withColumn("fraction", scaled_rate % _RATE_SCALE)
    running_totals = with_running_totals(doc_rates, ["source_key"], order, ["fraction"])
    carry = (
        F.col("fraction_running") - F.col("fraction") + _RATE_SCALE // 2
    ) % _RATE_SCALE
    return running_totals.withColumn(
        "copies", F.floor((carry + scaled_rate) / _RATE_SCALE)
    )
