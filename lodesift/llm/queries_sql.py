"""DuckDB queries for the audit tables expressible in SQL, written for clarity rather than speed."""

_CAPITALS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
_SMALL_LETTERS = "'abcdefghijklmnopqrstuvwxyz'"
_TEXT_SQL = "coalesce(text, '')"
_LOWER_TEXT_SQL = f"translate({_TEXT_SQL}, {_CAPITALS}, {_SMALL_LETTERS})"
_NON_SPACE_REGEX = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT item_id, size, unnest([
        array_to_string(words[place + 1:place + size], ' ')
        FOR place IN range(len(words) - size + 1)
    ]) AS phrase
    FROM (SELECT item_id, {_ALPHANUMERIC_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark)
    WHERE size > 0
),
stretches AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS start, unnest([
        array_to_string(words[place + 1:place + size], ' ')
        FOR place IN range(len(words) - size + 1)
    ]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS hit
    FROM stretches JOIN windows USING (phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""

REPEATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all({_TEXT_SQL}, {_NON_SPACE_REGEX}) AS words FROM documents),
places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start, unnest([
        array_to_string(words[place + 1:place + 50], ' ') FOR place IN range(len(words) - 49)
    ]) AS passage
    FROM texts
),
starts AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_old
    FROM places
),
judged AS (
    SELECT doc_id, start, word,
        bool_or(is_old) OVER (PARTITION BY doc_id ORDER BY start ROWS 49 PRECEDING) AS is_removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY start) FILTER (NOT is_removed), ''))
        AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[place + 1:place + 5], ' ')
        FOR place IN range(greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, {_NON_SPACE_REGEX}) AS words FROM documents)
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(one) AS component_id,
    doc_id = component_id AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id"""

# Does not handle obfuscated URLs.
URL_VERDICTS = f"""
WITH rules(verdict, domain, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
addresses AS (
    SELECT page_id, translate(parts.host, {_CAPITALS}, {_SMALL_LETTERS}) AS host, parts.path AS path
    FROM (
        SELECT page_id,
            regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts
        FROM pages)
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN rules
    ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""
