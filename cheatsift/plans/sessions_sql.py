"""DuckDB SQL for :mod:`cheatsift.plans.sessions`."""

from cheatsift.plans.game_data_sql import LABELLED, SESSIONS

PLAYER_SESSIONS = f"""{SESSIONS}
SELECT player, d, n_events, n_login, n_logout, duration_h, status FROM sessions
"""

SESSION_DURATION_RANKING = f"""{SESSIONS}
SELECT player, d, duration_h,
       row_number() OVER (ORDER BY duration_h DESC, player, d) AS position,
       (rank() OVER (ORDER BY duration_h DESC) - 1) / count(*) OVER () AS share_longer
FROM sessions WHERE status <> 'unbalanced'
"""

SESSION_FUNNEL_BY_DATE = f"""{LABELLED}
SELECT d, sum(s.n_events)::BIGINT AS n_events, count(*) AS n_sessions,
       count(s.duration_h) AS n_balanced,
       count(*) FILTER (s.duration_h < 0) AS n_negative,
       count(*) FILTER (s.duration_h = 0) AS n_zero,
       count(*) FILTER (s.duration_h > 0) AS n_usable,
       count(*) FILTER (label = 0) AS n_plugin,
       d IN (SELECT d FROM plugin_list WHERE d IS NOT NULL AND player IS NOT NULL) AS date_listed
FROM sessions s LEFT JOIN labelled USING (player, d) GROUP BY d
"""

_STINTS = f"""{SESSIONS},
marks AS (
    SELECT *, lag(direction) OVER w AS previous, lead(direction) OVER w AS next,
           lead(ms) OVER w AS next_ms
    FROM events WHERE direction <> 0
    WINDOW w AS (PARTITION BY player ORDER BY ms, direction, line_id)
),
stints AS (
    SELECT line_id, player, 'closed' AS kind, ms AS login_ms, next_ms AS logout_ms
    FROM marks WHERE direction = -1 AND next = 1
    UNION ALL
    SELECT line_id, player, 'no_logout', ms, NULL
    FROM marks WHERE direction = -1 AND next IS DISTINCT FROM 1
    UNION ALL
    SELECT line_id, player, 'no_login', NULL, ms
    FROM marks WHERE direction = 1 AND previous IS DISTINCT FROM -1
)"""

LOGIN_LOGOUT_STINTS = f"""{_STINTS}
SELECT *, (logout_ms - login_ms) / 3600000 AS duration_h FROM stints
"""

OVERNIGHT_ONLINE_HOURS = f"""{_STINTS},
days AS (
    SELECT *, 86400000 * unnest(generate_series(login_ms // 86400000, logout_ms // 86400000))
              AS midnight
    FROM stints WHERE kind = 'closed'
),
pieces AS (
    SELECT player, strftime(epoch_ms(midnight), '%Y-%m-%d') AS d, login_ms < midnight AS carried,
           least(logout_ms, midnight + 86400000) - greatest(login_ms, midnight) AS ms
    FROM days
)
SELECT player, d, sum(ms) / 3600000 AS online_h, sum(if(carried, ms, 0)) / 3600000 AS carried_h,
       any_value(status) AS session_status
FROM pieces LEFT JOIN sessions USING (player, d) WHERE ms > 0 GROUP BY player, d
"""
