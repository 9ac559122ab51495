"""DuckDB reference queries for :mod:`cheatsift.plans.cases`."""

from cheatsift.plans.game_data_sql import LABELLED, SESSIONS

PLUGIN_USERS_BY_DATE = """
SELECT d, count(*) AS n_entries, count(DISTINCT player) AS n_players,
       list_sort(list(DISTINCT player)) AS players
FROM plugin_list WHERE d IS NOT NULL AND player IS NOT NULL GROUP BY d
"""

PLUGIN_CASES = """
SELECT player, d, count(*) AS n_entries
FROM plugin_list WHERE d IS NOT NULL AND player IS NOT NULL GROUP BY player, d
"""

PLUGIN_LIST_OUTCOMES = f"""{SESSIONS},
listed AS ({PLUGIN_CASES})
SELECT player, d, n_entries,
       coalesce(status, if(player IN (SELECT player FROM sessions),
                           'other_dates_only', 'unknown_player')) AS outcome,
       coalesce(n_events, 0) AS n_events
FROM listed LEFT JOIN sessions USING (player, d)
"""

REPEAT_OFFENDER_HISTORY = rf"""{SESSIONS},
offences AS (
    SELECT DISTINCT player, d, try_cast(d AS DATE) AS day FROM plugin_list
    WHERE player IS NOT NULL AND regexp_full_match(d, '\d\d\d\d-\d\d-\d\d') AND day IS NOT NULL
),
runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY player ORDER BY day))::INT AS run FROM offences
),
records AS (
    SELECT player, count(*) AS n_days, min(d) AS first_d, max(d) AS last_d,
           max(streak) AS longest_streak
    FROM (SELECT *, count(*) OVER (PARTITION BY player, run) AS streak FROM runs) GROUP BY player
)
SELECT *, (SELECT count(*) FROM sessions s WHERE s.player = r.player) AS n_sessions,
       (SELECT count(*) FROM sessions s WHERE s.player = r.player AND s.d > r.last_d)
           AS n_sessions_after
FROM records r
"""

PLUGIN_PREVALENCE_ROLLUP = f"""{LABELLED},
homes AS (SELECT player, d, first(server ORDER BY ms, line_id) AS home FROM events GROUP BY ALL)
SELECT ['server_date', 'server', 'date', 'total'][grouping(home, l.d) + 1] AS level,
       coalesce(home, 'ALL') AS server, coalesce(l.d, 'ALL') AS d,
       count(*) AS n_sessions, count(*) FILTER (label = 0) AS n_plugin_sessions,
       count(DISTINCT player) AS n_players,
       count(DISTINCT player) FILTER (label = 0) AS n_plugin_players,
       sum(duration_h * (1 - label)) / sum(duration_h) AS plugin_hours_share
FROM labelled l JOIN homes USING (player, d) GROUP BY CUBE (home, l.d) HAVING count(*) > 0
"""

PLUGIN_REPORT_DELAY = r"""
WITH delays AS (
    SELECT min(listed_at)::DATE - try_cast(d AS DATE) AS delay_days FROM plugin_list
    WHERE player IS NOT NULL AND regexp_full_match(d, '\d\d\d\d-\d\d-\d\d') GROUP BY player, d
)
SELECT delay_days, count(*) AS n_cases,
       sum(n_cases) OVER (ORDER BY delay_days) / sum(n_cases) OVER () AS share_reported
FROM delays WHERE delay_days IS NOT NULL GROUP BY delay_days
"""
