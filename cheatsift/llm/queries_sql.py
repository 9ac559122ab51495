"""Brute-force reference implementations of the corpus reports in DuckDB SQL."""

_WORDS_CTE = r"""
    words AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    )
"""
_TO_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

NEAR_DUPLICATE_CLASSES = f"""
    WITH RECURSIVE {_WORDS_CTE},
    listed AS (
        SELECT doc_id, unnest([
            coalesce(array_to_string(words[first:first + 4], ' '), '')
            FOR first IN range(1, greatest(len(words) - 3, 2))
        ]) AS ngram
        FROM words
    ),
    ngrams AS (SELECT DISTINCT doc_id, translate(ngram, {_TO_LOWER}) AS ngram FROM listed),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM ngrams),
    links AS (
        SELECT a.doc_id, b.doc_id AS partner
        FROM sized a JOIN sized b ON a.ngram = b.ngram AND a.doc_id <> b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
    ),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION
        SELECT reach.doc_id, partner FROM reach JOIN links ON reached = links.doc_id
    )
    SELECT doc_id, min(reached) AS class_id,
           (SELECT count(*) FROM links WHERE links.doc_id = reach.doc_id) AS n_links
    FROM reach GROUP BY doc_id
"""

SHARED_LINE_REMOVAL = rf"""
    WITH split AS (
        SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
    ),
    lines AS (
        SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
    ),
    keyed AS (
        SELECT *, translate(
            regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_TO_LOWER}
        ) AS key
        FROM lines
    ),
    common AS (
        SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
        GROUP BY key HAVING count(DISTINCT doc_id) >= 5
    ),
    judged AS (
        SELECT *, coalesce(keeper = doc_id, true) AS kept FROM keyed LEFT JOIN common USING (key)
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT kept) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (kept), ''))
               AS kept_sha256
    FROM judged GROUP BY doc_id
"""

RULE_STATISTICS = rf"""
    WITH {_WORDS_CTE},
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM words
    ),
    triples AS (
        SELECT doc_id, position,
               word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS triple
        FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY position)
    ),
    repeated AS (
        SELECT doc_id, position FROM triples WHERE triple IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
    ),
    covered AS (SELECT DISTINCT doc_id, unnest(range(position, position + 3)) FROM repeated),
    measured AS (
        SELECT doc_id, len(words) AS n_words,
               coalesce(length(array_to_string(words, '')), 0) AS word_chars,
               len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
               [line FOR line IN string_split(coalesce(text, ''), chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
               (SELECT count(*) FROM covered WHERE covered.doc_id = words.doc_id) AS n_repeat_words
        FROM words JOIN documents USING (doc_id)
    )
    SELECT doc_id, n_words, word_chars, n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM measured
"""

REPEATED_PASSAGE_REMOVAL = f"""
    WITH {_WORDS_CTE},
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position,
               unnest([
                   array_to_string(words[first:first + 19], ' ')
                   FOR first IN range(1, len(words) - 18)
               ]) AS passage
        FROM words
    ),
    marked AS (
        SELECT *, passage IS NOT NULL
                  AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, position) > 1 AS seen
        FROM placed
    ),
    judged AS (
        SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY position ROWS 19 PRECEDING)
                  AS removed
        FROM marked
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), ''))
               AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
