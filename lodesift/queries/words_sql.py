"""DuckDB SQL for the word count and context word queries."""

from lodesift.queries.common_sql import PHRASE_MATCHES_EXPR, mining, explode_words_sql

_DOCUMENT_WORDS = f"SELECT doc_id, {explode_words_sql('text')} AS word FROM documents"
_CRAWL_WORDS = f"SELECT {explode_words_sql('line_text')} AS word FROM crawl_lines"

DOCUMENT_WORD_COUNT = (
    f"SELECT word, count(*) AS n FROM ({_DOCUMENT_WORDS}) GROUP BY ALL"
)

COMMON_WORDS = f"{DOCUMENT_WORD_COUNT} HAVING n >= 30"

CRAWL_WORD_COUNT = f"SELECT word, count(*) AS n FROM ({_CRAWL_WORDS}) GROUP BY ALL"

COMBINED_WORD_COUNT = f"""
SELECT word, count(*) AS n FROM (SELECT word FROM ({_DOCUMENT_WORDS}) UNION ALL {_CRAWL_WORDS})
GROUP BY ALL"""

TERM_COUNTS = (
    f"SELECT doc_id, word, count(*) AS n FROM ({_DOCUMENT_WORDS}) GROUP BY ALL"
)

CONTEXT_WORDS = f"""
SELECT file_path, line_no, generate_subscripts(words, 1)::INT AS match_no, unnest(words) AS word
FROM (SELECT *, {PHRASE_MATCHES_EXPR} AS words FROM crawl_lines)"""

CONTEXT_WORD_COUNT = f"SELECT word, count(*) AS n FROM ({CONTEXT_WORDS}) GROUP BY ALL"

PHRASE_CONTEXT_COUNTS = r"""
WITH phrases AS (SELECT DISTINCT lower(phrase) AS phrase FROM trigger_phrases WHERE phrase <> ''),
places AS (
    SELECT phrase, ' ' || lower(line_text) AS text, unnest(range(2, length(text))) AS place
    FROM crawl_lines JOIN phrases ON contains(lower(line_text), phrase)
),
uses AS MATERIALIZED (SELECT * FROM places WHERE substr(text, place, length(phrase)) = phrase)
SELECT phrase, regexp_extract(substr(text, place + length(phrase)), '^[ \t\v\f](\w+)', 1) AS word,
    count(*) AS n
FROM uses WHERE NOT regexp_matches(substr(text, place - 1, 1), '\w') AND word <> ''
GROUP BY ALL HAVING n >= 30"""

FOLLOWING_WORDS = r"""
WITH tokens AS (
    SELECT unnest(parts) AS token, unnest(parts[2:]) AS next_token
    FROM (SELECT regexp_extract_all(lower(line_text), '\w+\W*') AS parts FROM crawl_lines)
),
counts AS (
    SELECT token[:-2] AS word, regexp_extract(next_token, '\w+') AS next_word, count(*) AS n
    FROM tokens WHERE regexp_full_match(token, '\w+[ \t\v\f]') AND next_token IS NOT NULL
    GROUP BY ALL
)
SELECT word, next_word, row_number() OVER (same ORDER BY n DESC, next_word)::INT AS rank, n,
    n / sum(n) OVER same AS share
FROM counts WINDOW same AS (PARTITION BY word) QUALIFY rank <= 5 AND sum(n) OVER same >= 30"""

CONTEXT_WORD_LIFT = rf"""
WITH after AS ({CONTEXT_WORD_COUNT}),
anywhere AS (
    SELECT word, count(*) AS n_all
    FROM (SELECT unnest(regexp_extract_all(lower(line_text), '\w+')) AS word FROM crawl_lines)
    GROUP BY ALL
)
SELECT word, n AS n_after, n_all,
    (n / (SELECT sum(n) FROM after)) / (n_all / (SELECT sum(n_all) FROM anywhere)) AS lift
FROM after JOIN anywhere USING (word) WHERE n >= 30"""

_PAGE_WORDS_CTE = rf"""
placed AS (
    SELECT *, max(line_no) FILTER (line_text = 'WARC/1.0')
        OVER (PARTITION BY file_path ORDER BY line_no) AS record
    FROM crawl_lines QUALIFY record IS NOT NULL
),
parted AS (
    SELECT *, min(line_no) FILTER (line_text = '') OVER (PARTITION BY file_path, record) AS blank
    FROM placed
),
headers AS (
    SELECT file_path, record,
        arg_min(line_text, line_no) FILTER (starts_with(line_text, 'WARC-Target-URI:')) AS address,
        arg_min(line_text, line_no) FILTER (starts_with(line_text, 'WARC-Date: ')) AS dated
    FROM parted WHERE line_no < blank GROUP BY ALL
),
page_words AS (
    SELECT file_path, record, lower(regexp_extract(address, '://([A-Za-z0-9.-]*)', 1)) AS host,
        CASE WHEN regexp_full_match(dated, 'WARC-Date: \d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(dated[12:], '%Y-%m-%dT%H:%M:%SZ')::DATE END AS fetch_date,
        unnest({PHRASE_MATCHES_EXPR}) AS word
    FROM parted JOIN headers USING (file_path, record) WHERE line_no > blank
)"""

CONTEXT_WORDS_BY_HOST = f"""
WITH {_PAGE_WORDS_CTE}
SELECT host, word, row_number() OVER (PARTITION BY host ORDER BY n DESC, word)::INT AS rank, n
FROM (SELECT host, word, count(*) AS n FROM page_words WHERE host <> '' GROUP BY ALL)
QUALIFY rank <= 5"""

CONTEXT_WORD_TREND = f"""
WITH {_PAGE_WORDS_CTE}
SELECT fetch_date, word, n, n / sum(n) OVER (PARTITION BY fetch_date) AS share
FROM (SELECT fetch_date, word, count(*) AS n FROM page_words WHERE fetch_date NOT NULL GROUP BY ALL)
QUALIFY sum(n) OVER (PARTITION BY word) >= 30"""

CONTEXT_WORD_SETS = f"""
WITH RECURSIVE {_PAGE_WORDS_CTE},
baskets AS (
    SELECT DISTINCT 0 AS scope, record || ' ' || file_path AS basket_id, word AS item_id
    FROM page_words
),
{mining(max_size=3)}
SELECT k, array_to_string(items, ',') AS words, support FROM itemsets WHERE k > 1"""
