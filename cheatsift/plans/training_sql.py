"""DuckDB SQL for the naive Bayes queries of :mod:`cheatsift.plans.training`."""

from cheatsift.plans.game_data_sql import LABELLED

_BAYES = f"""{LABELLED},
masses AS (
    SELECT label, op, count(*) AS n_sessions, sum(unit) AS mass
    FROM labelled_rates WHERE split = 'train' GROUP BY label, op
),
bayes AS (
    SELECT label, op, n_sessions,
           ln((n_sessions + 1) / sum(n_sessions + 1) OVER (PARTITION BY op)) AS log_prior,
           ln((mass + 1) / sum(mass + 1) OVER (PARTITION BY label)) AS log_share
    FROM masses QUALIFY count(*) OVER (PARTITION BY op) = 2
)"""

BAYES_PARAMETERS = (
    f"{_BAYES} SELECT label, op, n_sessions, log_prior, log_share FROM bayes"
)

BAYES_TRAIN_EVALUATE = f"""{_BAYES},
evidence AS (
    SELECT player, d, r.label, b.label AS class, any_value(log_prior) + sum(unit * log_share) AS e
    FROM labelled_rates r JOIN bayes b USING (op) WHERE split = 'test'
    GROUP BY player, d, r.label, b.label
)
SELECT player, d, label, first(class ORDER BY e DESC, class) AS prediction
FROM evidence GROUP BY player, d, label
"""

BAYES_DAILY_BACKTEST = f"""{LABELLED},
checked AS (SELECT * FROM labelled_rates WHERE date_listed),
masses AS (
    SELECT day.d, label, op, count(*) AS n, sum(unit) AS mass
    FROM (SELECT DISTINCT d FROM checked) day JOIN checked ON checked.d < day.d
    GROUP BY day.d, label, op
),
bayes AS (
    SELECT d, label, op, sum(n) OVER (PARTITION BY d, op)::BIGINT AS n_train,
           ln((n + 1) / (n_train + 2)) AS log_prior,
           ln((mass + 1) / sum(mass + 1) OVER (PARTITION BY d, label)) AS log_share
    FROM masses QUALIFY count(*) OVER (PARTITION BY d, op) = 2
),
evidence AS (
    SELECT player, d, n_train, r.label, b.label AS class,
           any_value(log_prior) + sum(unit * log_share) AS e
    FROM checked r JOIN bayes b USING (d, op) GROUP BY player, d, n_train, r.label, b.label
),
judged AS (
    SELECT d, n_train, label, first(class ORDER BY e DESC, class) AS prediction
    FROM evidence GROUP BY player, d, n_train, label
)
SELECT d, n_train, count(*) AS n_test,
       count(*) FILTER (prediction = 0 AND label = 0) AS n_caught,
       count(*) FILTER (prediction = 0 AND label = 1) AS n_accused,
       count(*) FILTER (prediction = 1 AND label = 0) AS n_missed,
       avg((prediction = label)::INT) AS accuracy
FROM judged GROUP BY d, n_train
"""
