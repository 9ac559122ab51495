"""Reusable DuckDB CTEs for the stages in :mod:`cheatsift.plans.game_data`."""

CATALOG = """
WITH catalog AS (
    SELECT op, arg_max(player_idx, line_no) AS player_idx,
           (row_number() OVER (ORDER BY op) - 1)::INT AS slot, count(*) AS n_rows
    FROM op_lookup WHERE op IS NOT NULL AND player_idx >= 0 GROUP BY op
)"""

EVENTS = CATALOG + r""",
matches AS (
    SELECT *,
           nullif(regexp_extract(line, '(?:PLAYER|LOGIN)\|\[([0-9]{7})', 1), '') AS op,
           nullif(regexp_extract(line, '^2016-\d\d-\d\d \d\d:\d\d:\d\d'), '') AS stamp,
           nullif(regexp_extract(
               line, '(?:PLAYER|LOGIN)\|\[[0-9]{7}\][^\n\r\x{85}\x{2028}\x{2029}]*'), '') AS tail
    FROM game_log
),
arguments AS (
    SELECT *, list_transform(
        string_split(nullif(rtrim(string_split(rtrim(tail, ']'), ']')[-1], ','), ''), ','),
        lambda field: regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS fields
    FROM matches
),
lines AS (
    SELECT arguments.*, slot, fields[player_idx::BIGINT + 1] AS player
    FROM arguments LEFT JOIN catalog USING (op)
),
events AS (
    SELECT line_id, server, landed_at, line, player, stamp[1:10] AS d, op, slot,
           epoch_ms(TIMESTAMP '2016-01-01' + to_months(stamp[6:7]::INT - 1)
                    + to_days(stamp[9:10]::INT - 1) + to_hours(stamp[12:13]::INT)
                    + to_minutes(stamp[15:16]::INT) + to_seconds(stamp[18:19]::INT)) AS ms,
           CASE op WHEN '5300030' THEN -1 WHEN '5300035' THEN 1 ELSE 0 END AS direction
    FROM lines WHERE stamp IS NOT NULL AND player IS NOT NULL
)"""

# The SELECT expressions that aggregate a group of events into a session.
SESSION_MEASURES = """
    count(*) AS n_events,
    count(*) FILTER (direction = -1) AS n_login,
    count(*) FILTER (direction = 1) AS n_logout,
    sum(direction * ms)::BIGINT AS online_ms,
    CASE WHEN n_login = n_logout THEN online_ms / 3600000 END AS duration_h,
    CASE WHEN n_login <> n_logout THEN 'unbalanced'
         WHEN online_ms > 0 THEN 'usable' ELSE 'not_positive' END AS status"""

SESSIONS = f"""{EVENTS},
sessions AS (SELECT player, d, {SESSION_MEASURES} FROM events GROUP BY player, d),
usable AS (SELECT * FROM sessions WHERE status = 'usable'),
op_counts AS (SELECT player, d, op, count(*) AS cnt FROM events GROUP BY ALL),
slots AS (SELECT player, d, duration_h, online_ms, unnest((SELECT list(op) FROM catalog)) AS op
          FROM usable),
rates AS (
    SELECT player, d, op, slot, coalesce(cnt, 0) AS n, n / duration_h AS rate,
           n / online_ms AS fraction, n / sqrt(sum(n * n) OVER (PARTITION BY player, d)) AS unit
    FROM slots JOIN catalog USING (op) LEFT JOIN op_counts USING (player, d, op)
)"""

LABELLED = f"""{SESSIONS},
labelled AS (
    SELECT *,
           (NOT EXISTS (FROM plugin_list p WHERE p.player = u.player AND p.d = u.d))::DOUBLE
               AS label,
           EXISTS (FROM plugin_list p WHERE p.player IS NOT NULL AND p.d = u.d) AS date_listed,
           (('0x' || md5(player || '|' || d || '|22')[1:8])::BIGINT % 100)::INT AS bucket,
           if(bucket < 70, 'train', 'test') AS split
    FROM usable u
),
labelled_rates AS (
    SELECT rates.*, label, split, date_listed FROM rates JOIN labelled USING (player, d)
)
"""

# These CTEs do not depend on the ones above, so the caller supplies the leading WITH.
SAVED_EXAMPLES = r"""
tokens AS (
    SELECT example_id,
           regexp_split_to_array(
               regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' +') AS tokens
    FROM saved_features
),
numbers AS (
    SELECT example_id, try_cast(tokens[1] AS DOUBLE) AS label,
           [try_cast(split_part(t, ':', 1) AS DOUBLE) FOR t IN tokens[2:]] AS indexes,
           [try_cast(split_part(t, ':', 2) AS DOUBLE) FOR t IN tokens[2:]] AS entries
    FROM tokens
    WHERE regexp_full_match(tokens[1], '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
      AND [] = [t FOR t IN tokens[2:]
                IF NOT regexp_full_match(t, '\d+:[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')]
),
saved AS (
    SELECT example_id, label,
           [coalesce(entries[list_position(indexes, i::DOUBLE)], 0) FOR i IN range(1, 201)]
               AS features
    FROM numbers
    WHERE label IN (0, 1) AND indexes = list_sort(list_distinct(indexes))
      AND [] = [i FOR i IN indexes IF i NOT BETWEEN 1 AND 200]
      AND [] = [x FOR x IN entries IF x IS NULL OR x < 0 OR NOT isfinite(x)]
)"""
