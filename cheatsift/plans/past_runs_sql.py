"""DuckDB SQL for :mod:`cheatsift.plans.past_runs`."""

_CURVE_POINTS = """
WITH points AS (
    SELECT DISTINCT run_stamp, model, score + 0.0 AS threshold,
           count(*) FILTER (label = 1) OVER above AS tp,
           count(*) FILTER (label = 0) OVER above AS fp,
           count(*) FILTER (label = 1) OVER whole AS p, count(*) FILTER (label = 0) OVER whole AS q
    FROM past_scores WHERE isfinite(score) AND label IN (0, 1)
    WINDOW whole AS (PARTITION BY run_stamp, model),
           above AS (PARTITION BY run_stamp, model ORDER BY score + 0.0 DESC)
),
curve AS (
    SELECT *, tp / (tp + fp) AS prec, if(p = 0, 0, tp / p) AS recall, if(q = 0, 0, fp / q) AS fpr
    FROM points
)"""

THRESHOLD_CURVES = f"""{_CURVE_POINTS}
SELECT run_stamp, model, threshold, tp, fp, prec AS "precision", recall,
       if(prec + recall = 0, 0, 2 * prec * recall / (prec + recall)) AS f_measure
FROM curve
"""

SCORE_METRICS_REPORT = f"""{_CURVE_POINTS},
strips AS (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER w) * (recall + lag(recall, 1, 0) OVER w) / 2 AS roc,
           (recall - lag(recall, 1, 0) OVER w) * (prec + lag(prec, 1, prec) OVER w) / 2 AS pr
    FROM curve WINDOW w AS (PARTITION BY run_stamp, model ORDER BY threshold DESC)
)
SELECT run_stamp, model, max(p + q) AS n, max(p) AS n_positive,
       sum(roc) + (1 - max(fpr)) * (1 + max(recall)) / 2 AS auc, sum(pr) AS aupr
FROM strips GROUP BY run_stamp, model
"""

PREDICTION_METRICS_REPORT = """
WITH shares AS (
    SELECT run_stamp, model, count(*) AS n, avg((prediction = label)::INT) AS accuracy,
           avg(label) FILTER (prediction = 1) AS p, avg(prediction) FILTER (label = 1) AS r
    FROM past_predictions WHERE prediction IN (0, 1) AND label IN (0, 1) GROUP BY run_stamp, model
)
SELECT run_stamp, model, n, accuracy, coalesce(p, 'NaN') AS "precision",
       coalesce(r, 'NaN') AS recall, coalesce(2 * p * r / nullif(p + r, 0), 'NaN') AS f1_measure
FROM shares
"""

BAN_THRESHOLD_CHOICE = """
WITH cuts AS (
    SELECT DISTINCT run_stamp, model, score + 0.0 AS cut, count(*) OVER below AS flagged,
           count(*) FILTER (label = 0) OVER below AS caught,
           count(*) FILTER (label = 0) OVER (PARTITION BY run_stamp, model) AS plugin_users
    FROM (SELECT DISTINCT * FROM past_scores WHERE isfinite(score) AND label IN (0, 1))
    WINDOW below AS (PARTITION BY run_stamp, model ORDER BY score + 0.0)
),
tried AS (
    SELECT *, 100 * caught >= target_pct * flagged AS ok
    FROM (SELECT *, unnest([80, 90, 99]) AS target_pct FROM cuts)
)
SELECT run_stamp, model, target_pct, if(ok, cut, NULL) AS threshold,
       if(ok, flagged, 0) AS n_flagged, if(ok, caught, 0) AS n_caught,
       if(ok, caught / plugin_users, NULL) AS plugin_recall
FROM tried
QUALIFY row_number() OVER (
    PARTITION BY run_stamp, model, target_pct ORDER BY ok DESC, caught DESC, cut) = 1
"""

PLUGIN_CLASS_METRICS_BY_DATE = """
SELECT run_stamp, model, d,
       count(*) FILTER (prediction = 0 AND label = 0) AS n_caught,
       count(*) FILTER (prediction = 0 AND label = 1) AS n_accused,
       count(*) FILTER (prediction = 1 AND label = 0) AS n_missed,
       count(*) FILTER (prediction = 1 AND label = 1) AS n_cleared,
       n_caught / nullif(n_caught + n_accused, 0) AS plugin_precision,
       n_caught / nullif(n_caught + n_missed, 0) AS plugin_recall,
       n_accused / nullif(n_accused + n_cleared, 0) AS accusation_rate
FROM (SELECT DISTINCT * FROM past_predictions WHERE prediction IN (0, 1) AND label IN (0, 1))
GROUP BY run_stamp, model, d
"""

SCORE_CALIBRATION = """
SELECT run_stamp, least(floor(10 * score), 9)::INT AS bin, count(*) AS n, avg(score) AS mean_score,
       avg(label) AS ordinary_share, avg((score - label) ** 2) AS brier
FROM (SELECT DISTINCT * FROM past_scores)
WHERE model = 'logistic' AND score BETWEEN 0 AND 1 AND label IN (0, 1) GROUP BY run_stamp, bin
"""

DAILY_TOP_SUSPECTS = """
WITH latest AS (
    SELECT * FROM past_scores WHERE isfinite(score)
    QUALIFY row_number() OVER (PARTITION BY model, player, d ORDER BY run_stamp DESC) = 1
)
SELECT model, d,
       (row_number() OVER (PARTITION BY model, d ORDER BY score + 0.0, player))::INT AS position,
       player, run_stamp, score
FROM latest WHERE label IS DISTINCT FROM 0 QUALIFY position <= 20
"""

_VERDICTS = """
WITH verdicts AS (
    SELECT run_stamp, model, player, d, label,
           (score > if(model = 'svm', 0, 0.5))::DOUBLE AS verdict
    FROM past_scores WHERE isfinite(score) AND model IN ('svm', 'logistic')
    UNION
    SELECT run_stamp, model, player, d, label, prediction
    FROM past_predictions WHERE prediction IN (0, 1) AND model NOT IN ('svm', 'logistic')
)"""

MODEL_LEADERBOARD = f"""{_VERDICTS},
standings AS (
    SELECT run_stamp, model, count(*) AS n, count(*) FILTER (verdict = label) / n AS accuracy,
           2 * sum((1 - verdict) * (1 - label)) / nullif(sum(2 - verdict - label), 0) AS plugin_f1
    FROM verdicts WHERE label IN (0, 1) GROUP BY run_stamp, model
)
SELECT *, (rank() OVER (PARTITION BY run_stamp ORDER BY accuracy DESC))::INT AS place,
       lag(accuracy) OVER (PARTITION BY model ORDER BY run_stamp) AS prev_accuracy
FROM standings
"""

ENSEMBLE_VOTE_VERDICTS = f"""{_VERDICTS}
SELECT run_stamp, player, d, count(*)::INT AS n_votes,
       coalesce(list(model ORDER BY model) FILTER (verdict = 0), []) AS accusers,
       (avg(verdict) >= 0.5)::DOUBLE AS verdict
FROM verdicts GROUP BY run_stamp, player, d
"""

MODEL_DISAGREEMENT = """
WITH marks AS (
    SELECT DISTINCT run_stamp, model, player, d, prediction = label AS ok
    FROM past_predictions WHERE prediction IN (0, 1) AND label IN (0, 1)
)
SELECT run_stamp, a.model AS model_a, b.model AS model_b, count(*) AS n_shared,
       count(*) FILTER (a.ok AND b.ok) AS both_right,
       count(*) FILTER (a.ok AND NOT b.ok) AS only_a,
       count(*) FILTER (b.ok AND NOT a.ok) AS only_b,
       count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong,
       (only_a - only_b) ** 2 / nullif(only_a + only_b, 0) AS mcnemar
FROM marks a JOIN marks b USING (run_stamp, player, d) WHERE a.model < b.model
GROUP BY run_stamp, a.model, b.model
"""

ACCUSATION_FOLLOW_UP = f"""{_VERDICTS},
followed AS (
    SELECT run_stamp, model, player, bool_or(verdict = 0) AS accused,
           EXISTS (FROM plugin_list p WHERE p.player = v.player) AS listed
    FROM verdicts v
    WHERE NOT EXISTS (
        FROM plugin_list p
        WHERE p.player = v.player AND strftime(listed_at, '%Y%m%d%H%M%S') <= run_stamp
    )
    GROUP BY run_stamp, model, player HAVING count(*) FILTER (label = 0) = 0
)
SELECT run_stamp, model,
       count(*) FILTER (accused) AS n_accused,
       count(*) FILTER (accused AND listed) AS n_accused_listed,
       count(*) FILTER (NOT accused) AS n_cleared,
       count(*) FILTER (listed AND NOT accused) AS n_cleared_listed,
       n_accused_listed / nullif(n_accused, 0) / nullif(avg(listed::INT), 0) AS lift
FROM followed GROUP BY run_stamp, model
"""
