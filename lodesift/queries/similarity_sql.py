"""DuckDB SQL for the similarity queries."""

from lodesift.queries.common_sql import (
    COMPONENTS_CTE,
    shingle_ctes,
    user_baskets_cte,
    explode_words_sql,
)

_COLLECTION_SHINGLES_CTE = shingle_ctes("collection_docs")

_SIMILAR_PAIRS_CTE = """
similar_pairs AS (
    SELECT doc_a, doc_b, n_shared, n_shared / (a.size + b.size - n_shared) AS jaccard FROM (
        SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, count(*) AS n_shared
        FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id < b.doc_id GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = doc_a JOIN sizes b ON b.doc_id = doc_b
    WHERE jaccard >= 0.8::DOUBLE
)"""

CHAR_SHINGLES = f"WITH {_COLLECTION_SHINGLES_CTE} SELECT * FROM shingles"

SHINGLE_VOCABULARY = f"""
WITH {shingle_ctes("documents")} SELECT shingle, count(*) AS n_docs FROM shingles GROUP BY ALL"""

COLLECTION_JACCARD = f"""
WITH {_COLLECTION_SHINGLES_CTE},
members AS (SELECT collection_id, doc_id, size FROM collection_docs JOIN sizes USING (doc_id)),
cells AS (FROM members JOIN shingles USING (doc_id)),
shared AS (
    SELECT a.doc_id AS low, b.doc_id AS high, count(*) AS n
    FROM cells a JOIN cells b USING (collection_id, shingle) WHERE a.doc_id < b.doc_id GROUP BY ALL
)
SELECT collection_id, a.doc_id AS doc_a, b.doc_id AS doc_b,
    coalesce(n, 0) / nullif(a.size + b.size - coalesce(n, 0), 0) AS jaccard
FROM members a JOIN members b USING (collection_id)
LEFT JOIN shared ON low = a.doc_id AND high = b.doc_id WHERE a.doc_id < b.doc_id"""

DOCUMENT_COSINE = f"""
WITH terms AS (
    SELECT *, sqrt(sum(n * n) OVER (PARTITION BY doc_id)) AS norm FROM (
        SELECT collection_id, doc_id, word, count(*) AS n
        FROM (SELECT collection_id, doc_id, {explode_words_sql("text")} AS word FROM collection_docs)
        GROUP BY ALL)
)
SELECT collection_id, a.doc_id AS doc_a, b.doc_id AS doc_b, sum(a.n * b.n)::BIGINT AS dot,
    sum(a.n * b.n / a.norm / b.norm) AS cosine
FROM terms a JOIN terms b USING (collection_id, word) WHERE a.doc_id < b.doc_id GROUP BY ALL"""

SIMILAR_PAIRS_EXACT = (
    f"WITH {_COLLECTION_SHINGLES_CTE}, {_SIMILAR_PAIRS_CTE} SELECT * FROM similar_pairs"
)

SIMILAR_DOCUMENT_GROUPS = f"""
WITH RECURSIVE {_COLLECTION_SHINGLES_CTE}, {_SIMILAR_PAIRS_CTE},
nodes AS (SELECT doc_id AS node FROM collection_docs),
links AS MATERIALIZED (SELECT doc_a AS a, doc_b AS b FROM similar_pairs),
{COMPONENTS_CTE}
SELECT node AS doc_id, component AS group_id, size AS group_size FROM components"""

SIMILAR_BASKETS = f"""
WITH {user_baskets_cte()},
sized AS (SELECT *, count(*) OVER (PARTITION BY basket_id) AS size FROM baskets)
SELECT a.basket_id AS user_a, b.basket_id AS user_b,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b USING (item_id) WHERE a.basket_id < b.basket_id
GROUP BY user_a, user_b, a.size, b.size HAVING jaccard >= 0.5"""
