"""DuckDB SQL for :mod:`cheatsift.plans.rates`."""

from cheatsift.plans.game_data_sql import LABELLED, SAVED_EXAMPLES, SESSIONS

OP_RATE_CLASS_PROFILE = f"""{LABELLED}
SELECT op, label, count(*) AS n_sessions, count(*) FILTER (n > 0) AS n_active,
       avg(rate) AS mean_rate, stddev_pop(rate) AS stddev_rate, median(rate) AS median_rate,
       max(rate) AS max_rate
FROM labelled_rates GROUP BY op, label
"""

OP_RATE_SEPARATION = f"""{LABELLED},
ranked AS (
    SELECT op, label, rank() OVER (PARTITION BY op ORDER BY fraction)
                      + (count(*) OVER (PARTITION BY op, fraction) - 1) / 2 AS mid_rank
    FROM labelled_rates
)
SELECT op, count(*) FILTER (label = 0) AS n_plugin, count(*) FILTER (label = 1) AS n_ordinary,
       (sum(mid_rank) FILTER (label = 0) - n_plugin * (n_plugin + 1) / 2)
           / nullif(n_plugin * n_ordinary, 0) AS plugin_auc
FROM catalog LEFT JOIN ranked USING (op) GROUP BY op
"""

OP_RATE_CORRELATION = f"""{SESSIONS},
measured AS (
    SELECT a.op AS op_a, b.op AS op_b, count(*) FILTER (a.n > 0 AND b.n > 0) AS n_both,
           CASE WHEN min(a.fraction) < max(a.fraction) AND min(b.fraction) < max(b.fraction)
                THEN corr(a.rate, b.rate) END AS correlation
    FROM rates a JOIN rates b USING (player, d) WHERE a.op < b.op GROUP BY a.op, b.op
),
pairs AS (SELECT a.op AS op_a, b.op AS op_b FROM catalog a JOIN catalog b ON a.op < b.op)
SELECT op_a, op_b, coalesce(n_both, 0) AS n_both, correlation
FROM pairs LEFT JOIN measured USING (op_a, op_b)
"""

FEATURE_DRIFT = f"""{SESSIONS}, {SAVED_EXAMPLES},
old_cells AS (SELECT features, unnest((SELECT list(op) FROM catalog)) AS op FROM saved),
cells AS (
    SELECT op, true AS old, coalesce(features[slot + 1], 0) AS rate
    FROM old_cells JOIN catalog USING (op)
    UNION ALL SELECT op, false, rate FROM rates
),
gaps AS (
    SELECT *, count(*) FILTER (old) OVER upto / nullif(count(*) FILTER (old) OVER whole, 0)
              - count(*) FILTER (NOT old) OVER upto
                / nullif(count(*) FILTER (NOT old) OVER whole, 0) AS gap
    FROM cells
    WINDOW whole AS (PARTITION BY op), upto AS (PARTITION BY op ORDER BY round(rate, 6))
)
SELECT op, count(*) FILTER (old) AS n_old, count(*) FILTER (NOT old) AS n_new,
       avg(rate) FILTER (old) AS mean_old, avg(rate) FILTER (NOT old) AS mean_new,
       max(abs(gap)) AS ks_distance
FROM catalog LEFT JOIN gaps USING (op) GROUP BY op
"""

RATE_OUTLIER_SESSIONS = f"""{LABELLED},
limits AS (
    SELECT op, list_sort(list(fraction))[(99 * count(*) + 99) // 100] AS fastest
    FROM labelled_rates WHERE label = 1 GROUP BY op
)
SELECT player, d, label, count(*)::INT AS n_ops, list(op ORDER BY op) AS ops
FROM labelled_rates JOIN limits USING (op) WHERE fraction > fastest
GROUP BY player, d, label HAVING count(*) >= 3
"""
