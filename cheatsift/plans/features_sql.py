"""DuckDB reference queries for :mod:`cheatsift.plans.features`."""

from cheatsift.plans.game_data_sql import LABELLED, SAVED_EXAMPLES, SESSIONS

LABELLED_FEATURES = f"""{LABELLED}
SELECT player, d, label, list(rate ORDER BY slot) AS features FROM labelled_rates GROUP BY ALL
"""

SESSION_ACTION_RATES = f"""{SESSIONS}
SELECT player, d, op, slot, n AS cnt, rate FROM rates WHERE n > 0
"""

NORMALIZED_FEATURES = f"""{LABELLED}
SELECT player, d, label, list(unit ORDER BY slot) AS features FROM labelled_rates GROUP BY ALL
"""

TRAIN_TEST_SPLIT = f"{LABELLED} SELECT player, d, label, bucket, split FROM labelled"

SPLIT_CLASS_COUNTS = f"""{LABELLED},
cells(split, label) AS (VALUES ('train', 0::DOUBLE), ('train', 1), ('test', 0), ('test', 1))
SELECT split, label, count(player) AS n_sessions,
       n_sessions / nullif(sum(n_sessions) OVER (PARTITION BY split), 0) AS share
FROM cells LEFT JOIN labelled USING (split, label) GROUP BY split, label
"""

SAVED_FEATURES_READ = (
    f"WITH {SAVED_EXAMPLES} SELECT example_id, label, features FROM saved"
)

_FEATURE_VERSION = f"""{LABELLED}
SELECT player, d, label, list(rate ORDER BY slot) AS features,
       list((op, n) ORDER BY op) FILTER (n > 0) AS by_op
FROM labelled_rates GROUP BY player, d, label
"""

CATALOG_CHANGE_BACKFILL = f"""
SELECT player, d,
       CASE WHEN v1.label IS NULL THEN 'added' WHEN v2.label IS NULL THEN 'removed'
            WHEN v1.by_op = v2.by_op THEN 'same' ELSE 'recounted' END AS change,
       coalesce(v1.label, v2.label) AS label, v2.features
FROM ({_FEATURE_VERSION}) v1
FULL JOIN ({_FEATURE_VERSION.replace("op_lookup", "op_lookup_next")}) v2 USING (player, d)
"""
