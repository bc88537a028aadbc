"""DuckDB reference SQL that defines the expected results of the exact text queries.

These statements favour clarity over scalability; the tests compare query output against them.
"""

_ASCII_LOWER_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_TEXT_EXPR = "coalesce(text, '')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_TERM_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

BENCHMARK_OVERLAP_SQL = f"""
WITH corpus AS (
    SELECT doc_id, regexp_extract_all(translate({_TEXT_EXPR}, {_ASCII_LOWER_ARGS}), {_TERM_PATTERN}) AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all(translate({_TEXT_EXPR}, {_ASCII_LOWER_ARGS}), {_TERM_PATTERN}) AS words
    FROM benchmark
), windows AS (
    SELECT item_id::VARCHAR AS item, words[start:start + 9] AS phrase
    FROM items, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS starts(start)
    WHERE len(words) > 0
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(generate_series(1, len(words))) AS start
    FROM corpus
), ahead AS (
    SELECT doc_id, start, list(word) OVER (PARTITION BY doc_id ORDER BY start
                                           ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM places
), runs AS (
    SELECT doc_id, start, run[1:size] AS phrase
    FROM ahead JOIN (SELECT DISTINCT len(phrase) AS size FROM windows) ON size <= len(run)
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + len(phrase))) AS place
    FROM runs JOIN windows USING (phrase)
)
SELECT doc_id, max(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM corpus LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_CLUSTERS_SQL = f"""
WITH RECURSIVE corpus AS (
    SELECT doc_id, regexp_extract_all(translate({_TEXT_EXPR}, {_ASCII_LOWER_ARGS}), {_WORD_PATTERN}) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[start:start + 3], ' ')
                                    FOR start IN generate_series(1, greatest(len(words) - 3, 1))])
                            AS shingle
    FROM corpus
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS found FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = found
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
       min(found) AS component_id
FROM reached
GROUP BY doc_id
"""

LINE_DEDUP_SQL = rf"""
WITH split AS (
    SELECT doc_id, string_split({_TEXT_EXPR}, chr(10)) AS own FROM documents
), lines AS (
    SELECT doc_id, unnest(own) AS line, generate_subscripts(own, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        {_ASCII_LOWER_ARGS}) AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 20 AND count(DISTINCT doc_id) OVER holders >= 3
              AND doc_id < max(doc_id) OVER holders AS goes
    FROM keyed
    WINDOW holders AS (PARTITION BY line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""

SUBSTRING_DEDUP_SQL = f"""
WITH corpus AS (
    SELECT doc_id, regexp_extract_all({_TEXT_EXPR}, {_WORD_PATTERN}) AS own FROM documents
), words AS (
    SELECT doc_id, unnest(own) AS word, generate_subscripts(own, 1) AS place,
           unnest([md5_number(array_to_string(own[start:start + 34], ' '))
                   FOR start IN generate_series(1, len(own) - 34)]) AS run
    FROM corpus
), counted AS (
    SELECT *, count(run) OVER (PARTITION BY run) > 1 AS repeats FROM words
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           if(strlen(html) >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL)
               AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""
