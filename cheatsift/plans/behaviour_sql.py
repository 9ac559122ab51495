"""DuckDB reference queries for :mod:`cheatsift.plans.behaviour`."""

from cheatsift.plans.features_sql import NORMALIZED_FEATURES
from cheatsift.plans.game_data_sql import EVENTS, LABELLED

PLAYER_BEHAVIOUR_SHIFT = f"""
SELECT player, d, lag(d) OVER w AS prev_d, label, lag(label) OVER w AS prev_label,
       list_dot_product(features, lag(features) OVER w) AS similarity
FROM ({NORMALIZED_FEATURES})
WINDOW w AS (PARTITION BY player ORDER BY d) QUALIFY prev_d IS NOT NULL
"""

ACTION_TIMING_REGULARITY = f"""{LABELLED},
gaps AS (
    SELECT player, d, (ms - lag(ms) OVER (PARTITION BY player, d ORDER BY ms)) // 1000 AS gap
    FROM events WHERE direction = 0 QUALIFY gap IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY player, d, gap) AS alike FROM gaps)
SELECT player, d, label, count(*) AS n_gaps, avg(gap) AS mean_gap_s,
       stddev_pop(gap) / nullif(avg(gap), 0) AS variation,
       first(gap ORDER BY alike DESC, gap) AS modal_gap_s, max(alike) / count(*) AS modal_share
FROM counted JOIN labelled USING (player, d) GROUP BY player, d, label HAVING count(*) >= 2
"""

ACTION_SEQUENCE_PATTERNS = f"""{LABELLED},
held AS (
    SELECT DISTINCT player, d, label, op AS first_op, lead(op) OVER w AS second_op,
           lead(op, 2) OVER w AS third_op
    FROM events JOIN labelled USING (player, d) WHERE direction = 0
    WINDOW w AS (PARTITION BY player, d ORDER BY ms, line_id)
)
SELECT first_op, second_op, third_op, count(*) FILTER (label = 0) AS n_plugin,
       count(*) FILTER (label = 1) AS n_ordinary,
       avg(1 - label) / (SELECT avg(1 - label) FROM labelled) AS lift
FROM held WHERE third_op IS NOT NULL GROUP BY first_op, second_op, third_op
HAVING n_plugin >= 1 AND 100 * n_plugin >= (SELECT count(*) FROM labelled WHERE label = 0)
"""

SYNCHRONIZED_LOGIN_RINGS = f"""
WITH RECURSIVE logins AS MATERIALIZED (
    {EVENTS} SELECT DISTINCT player, server, d, ms FROM events WHERE direction = -1 AND player <> ''
),
links AS MATERIALIZED (
    SELECT a.player, b.player AS partner
    FROM logins a JOIN logins b USING (server, d, ms) WHERE a.player <> b.player
    GROUP BY a.player, b.player HAVING count(DISTINCT d) >= 3
),
reached(player, other) AS (
    SELECT player, player FROM links
    UNION SELECT r.player, l.partner FROM reached r JOIN links l ON l.player = r.other
)
SELECT player, min(other) AS ring, count(DISTINCT other) AS ring_size,
       (SELECT count(*) FROM links l WHERE l.player = r.player) AS n_links,
       count(DISTINCT other) FILTER (other IN (SELECT player FROM plugin_list)) AS n_listed
FROM reached r GROUP BY player
"""
