"""DuckDB reference queries for :mod:`cheatsift.plans.logs`."""

from cheatsift.plans.game_data_sql import CATALOG, EVENTS, SESSION_MEASURES, SESSIONS

OP_CATALOG = f"{CATALOG} SELECT op, player_idx, slot, n_rows FROM catalog"

LOG_LINE_FIELDS = f"{EVENTS} SELECT line_id, op, stamp, player FROM lines"

LOG_EVENTS = f"{EVENTS} SELECT line_id, server, player, d, op, ms FROM events"

LOG_REJECT_QUARANTINE = f"""{EVENTS}
SELECT line_id, server,
       CASE WHEN coalesce(line, '') = '' THEN 'empty'
            WHEN stamp IS NULL THEN 'no_stamp'
            WHEN op IS NULL THEN 'no_op'
            WHEN slot IS NULL THEN 'untracked_op'
            WHEN tail IS NULL THEN 'no_arguments'
            ELSE 'too_few_fields' END AS reason,
       line
FROM lines WHERE stamp IS NULL OR player IS NULL
"""

OP_COVERAGE_REPORT = f"""{EVENTS},
seen AS (
    SELECT op, count(*) AS n, min(stamp) AS first_stamp, max(stamp) AS last_stamp
    FROM lines WHERE op IS NOT NULL GROUP BY op
),
used AS (SELECT op, count(*) AS n, count(DISTINCT player) AS players FROM events GROUP BY op)
SELECT op, slot IS NOT NULL AS tracked, coalesce(seen.n, 0) AS n_lines,
       coalesce(used.n, 0) AS n_events, coalesce(players, 0) AS n_players, first_stamp, last_stamp
FROM catalog FULL JOIN seen USING (op) LEFT JOIN used USING (op)
"""

PLAYER_INDEX_DISCOVERY = f"""{EVENTS},
cells AS (SELECT op, unnest(fields) AS field, generate_subscripts(fields, 1) - 1 AS idx FROM lines),
best AS (
    SELECT op, idx, count(*) AS hits FROM cells
    WHERE field IN (SELECT player FROM events WHERE direction = -1 AND player <> '')
    GROUP BY op, idx
    QUALIFY row_number() OVER (PARTITION BY op ORDER BY hits DESC, idx) = 1
),
seen AS (SELECT op, count(*) AS n_lines FROM lines WHERE op IS NOT NULL GROUP BY op)
SELECT op, n_lines, idx::INT AS best_idx, coalesce(hits, 0) AS n_hits, player_idx AS catalog_idx
FROM seen LEFT JOIN best USING (op) LEFT JOIN catalog USING (op)
"""

RESENT_LINE_IMPACT = f"""{SESSIONS},
clean AS (
    SELECT player, d, {SESSION_MEASURES}
    FROM (SELECT DISTINCT server, line, player, d, ms, direction FROM events) GROUP BY player, d
)
SELECT player, d, s.n_events, s.status, s.duration_h, c.n_events AS clean_events,
       c.status AS clean_status, c.duration_h AS clean_duration_h
FROM sessions s JOIN clean c USING (player, d) WHERE c.n_events < s.n_events
"""

LOG_DELIVERY_LAG = f"""{EVENTS},
lags AS (
    SELECT server, d, list_sort(list(floor(epoch(landed_at))::BIGINT - ms // 1000)) AS lags
    FROM events GROUP BY server, d
)
SELECT server, d, len(lags) AS n_events, len([x FOR x IN lags IF x > 7200]) AS n_late,
       lags[(n_events + 1) // 2] AS median_lag_s, lags[(99 * n_events + 99) // 100] AS p99_lag_s,
       lags[-1] AS max_lag_s
FROM lags
"""
