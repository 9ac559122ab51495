"""Exact threshold curves and their areas, for any number of groups and distinct scores.

Label 1.0 (ordinary player) is the positive class. Tied scores share one threshold. A group's full
curve is distributed across tasks and is never collected into a single one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cheatsift.conventions import ORDINARY_LABEL, PLUGIN_LABEL
from cheatsift.functions.scalars import is_finite, is_label, safe_divide
from cheatsift.operators.ordered import with_running_totals
from cheatsift.operators.skew import join_lookup


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a finite ``score`` and a valid ``label``."""
    return scores.where(is_finite("score") & is_label("label"))


def compute_curve_points(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct valid score (``threshold``).

    ``positives`` and ``negatives`` count the rows at the threshold, ``tp`` and ``fp`` count those
    at or above it, and ``n_positive`` and ``n_negative`` are the group totals.
    """
    # Adding 0.0 turns -0.0 into 0.0.
    per_score = (
        filter_valid_scores(scores)
        .groupBy(*keys, (F.col("score") + 0.0).alias("threshold"))
        .agg(*_label_count_columns())
    )
    points = with_running_totals(
        per_score, keys, [F.desc("threshold")], ["positives", "negatives"]
    )
    return points.withColumnsRenamed(
        {
            "positives_running": "tp",
            "negatives_running": "fp",
            "positives_total": "n_positive",
            "negatives_total": "n_negative",
        }
    )


def compute_coarse_curve_points(
    scores: DataFrame, keys: Sequence[str], n_cuts: int = 1000
) -> DataFrame:
    """Return an exact subset of :func:`compute_curve_points` without sorting or storing scores.

    The first pass approximates ``n_cuts`` quantiles per group and label, so a rare label gets as
    many cut points as a common one. The second pass counts the rows at and between cut points. A
    heavily tied score becomes a cut point, so only ties span much more than 1/``n_cuts`` of either
    label. Keys must not be null.
    """
    group_cols = [*keys, "_all"]
    label = F.col("label")
    score = F.col("score")
    scores = filter_valid_scores(scores).select(
        *keys, label, (score + 0.0).alias("score")
    )
    scores = scores.withColumn("_all", F.lit(True))
    probabilities = F.expr(
        f"array({', '.join(f'{n / n_cuts}D' for n in range(n_cuts + 1))})"
    )
    # The precision curve starts at the maximum score, which the quantile sketch may miss.
    quantiles = F.array_append(
        F.percentile_approx(score, probabilities, 10 * n_cuts), F.max(score)
    )
    by_label = scores.groupBy(*group_cols, label).agg(quantiles.alias("cuts"))
    merged_cuts = F.sort_array(F.array_distinct(F.flatten(F.collect_list("cuts"))))
    with_cuts = join_lookup(
        scores, by_label.groupBy(*group_cols).agg(merged_cuts.alias("cuts")), group_cols
    )

    def bisect(n_below: Column, step: Column) -> Column:
        return F.when(
            F.get("cuts", n_below + step - 1) < score, n_below + step
        ).otherwise(n_below)

    def to_bin(n_below: Column) -> Column:
        return 2 * n_below + F.get("cuts", n_below).eqNullSafe(score).cast("int")

    steps = F.lit(
        [2**power for power in reversed(range((2 * n_cuts + 4).bit_length()))]
    )
    binned = with_cuts.withColumn("bin", F.aggregate(steps, F.lit(0), bisect, to_bin))
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(F.desc("bin"))
    sums = {
        "tp": F.sum("positives").over(running_window),
        "fp": F.sum("negatives").over(running_window),
        "n_positive": F.sum("positives").over(group_window),
        "n_negative": F.sum("negatives").over(group_window),
    }
    return binned.groupBy(*keys, "bin").agg(*_label_count_columns()).withColumns(sums)


def _label_count_columns() -> list[Column]:
    return [
        F.count_if(F.col("label") == ORDINARY_LABEL).alias("positives"),
        F.count_if(F.col("label") == PLUGIN_LABEL).alias("negatives"),
    ]


def _counts_at_point() -> tuple[Column, Column]:
    return F.col("tp"), F.col("fp")


def _counts_before_point() -> tuple[Column, Column]:
    """Derive ``tp`` and ``fp`` at the next higher threshold from the current row alone."""
    return F.col("tp") - F.col("positives"), F.col("fp") - F.col("negatives")


def compute_threshold_curve(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F-measure at every threshold. A zero denominator yields 0."""
    tp, fp = _counts_at_point()
    return points.select(
        *keys,
        "threshold",
        "tp",
        "fp",
        (tp / (tp + fp)).alias("precision"),
        safe_divide(tp, F.col("n_positive"), 0.0).alias("recall"),
        (2 * tp / (tp + fp + F.col("n_positive"))).alias("f_measure"),
    )


def _area_columns(first_precision: float | None = None) -> list[Column]:
    tp, fp = _counts_at_point()
    prev_tp, prev_fp = _counts_before_point()
    n_positive = F.sum("positives")
    n_negative = F.sum("negatives")

    roc_trapezoids = F.sum(F.col("negatives") * ((tp + prev_tp) / 2))
    auc = F.when(n_negative == 0, 1.0).otherwise(
        safe_divide(roc_trapezoids / n_negative, n_positive, 0.0)
    )

    precision = tp / (tp + fp)
    prev_precision = F.coalesce(
        F.try_divide(prev_tp, prev_tp + prev_fp), F.lit(first_precision), precision
    )
    pr_trapezoids = F.sum(F.col("positives") * ((precision + prev_precision) / 2))
    return [
        (n_positive + n_negative).alias("n"),
        n_positive.alias("n_positive"),
        auc.alias("auc"),
        safe_divide(pr_trapezoids, n_positive, 0.0).alias("aupr"),
    ]


def compute_curve_areas(
    points: DataFrame, keys: Sequence[str], first_precision: float | None = None
) -> DataFrame:
    """Compute the trapezoidal areas under each group's ROC (``auc``) and precision-recall curves.

    The precision-recall curve starts at recall 0 with the precision of its first point, unless
    ``first_precision`` overrides it. Reports written with old Spark releases started it at 1.0.
    """
    return points.groupBy(*keys).agg(*_area_columns(first_precision))


def downsample_roc_curves(
    points: DataFrame, keys: Sequence[str], n_steps: int = 500
) -> DataFrame:
    """Return at most ``2 * n_steps + 2`` exact ROC points per group, and the area under them.

    The path from (0, 0) to (1, 1) is divided into equal steps. Each segment that crosses a step
    boundary keeps both endpoints, so a large tie remains one straight line and the area error is
    below 1/``n_steps``.
    """

    def roc_point(tp: Column, fp: Column) -> Column:
        return F.struct(
            safe_divide(fp, F.col("n_negative"), 0.0).alias("fpr"),
            safe_divide(tp, F.col("n_positive"), 0.0).alias("recall"),
        )

    def step_index(point: Column) -> Column:
        return F.floor((point["fpr"] + point["recall"]) / 2 * n_steps)

    def corner_point(value: float) -> Column:
        return F.struct(F.lit(value).alias("fpr"), F.lit(value).alias("recall"))

    start = roc_point(*_counts_before_point())
    end = roc_point(*_counts_at_point())
    sampled = F.flatten(
        F.collect_list(F.when(step_index(end) > step_index(start), F.array(start, end)))
    )
    curves = points.groupBy(*keys).agg(
        *_area_columns(),
        F.sort_array(
            F.array_union(sampled, F.array(corner_point(0.0), corner_point(1.0)))
        ).alias("roc"),
    )

    roc = F.col("roc")
    area = F.aggregate(
        F.sequence(F.lit(1), F.size(roc) - 1),
        F.lit(0.0),
        lambda acc, i: acc
        + (roc[i]["fpr"] - roc[i - 1]["fpr"])
        * (roc[i]["recall"] + roc[i - 1]["recall"])
        / 2,
    )
    return curves.select(
        *keys,
        "n",
        F.least(area, F.lit(1.0)).alias("approx_auc"),
        F.col("aupr").alias("approx_aupr"),
        "roc.fpr",
        "roc.recall",
    )


def with_flag_counts(points: DataFrame) -> DataFrame:
    """Add counts of the rows scoring at or below the threshold, and the plugin users among them."""
    prev_tp, prev_fp = _counts_before_point()
    n_caught = F.col("n_negative") - prev_fp
    return points.withColumns(
        {"n_flagged": n_caught + F.col("n_positive") - prev_tp, "n_caught": n_caught}
    )


def select_ban_thresholds(
    points: DataFrame,
    keys: Sequence[str],
    target_percents: Sequence[int] = (80, 90, 99),
) -> DataFrame:
    """Select the threshold with the highest plugin recall for each group and precision target."""
    n_flagged = F.col("n_flagged")
    n_caught = F.col("n_caught")

    def best_threshold(target_pct: int) -> Column:
        candidate = F.struct(
            (-n_caught).alias("rank"),
            "threshold",
            n_flagged,
            n_caught,
            F.try_divide(n_caught, F.col("n_negative")).alias("plugin_recall"),
        )
        best = F.min(F.when(100 * n_caught >= target_pct * n_flagged, candidate))
        return F.struct(F.lit(target_pct).alias("target_pct"), best.alias("cut"))

    return (
        with_flag_counts(points)
        .groupBy(*keys)
        .agg(F.array(*map(best_threshold, target_percents)).alias("choices"))
        .select(*keys, F.inline("choices"))
        .select(*keys, "target_pct", "cut.*")
        .drop("rank")
        .fillna(0, ["n_flagged", "n_caught"])
    )
