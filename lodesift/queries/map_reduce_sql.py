"""DuckDB SQL for the MapReduce queries."""

from lodesift.queries.common_sql import explode_words_sql

_WORDS = f"(SELECT collection_id, doc_id, {explode_words_sql('text')} AS word FROM collection_docs)"

COLLECTION_WORD_COUNT = f"SELECT word, count(*) AS n FROM {_WORDS} GROUP BY ALL"

INVERTED_INDEX = f"""
SELECT collection_id, word, array_to_string(list_sort(list(DISTINCT doc_id)), ',') AS doc_ids,
    count(DISTINCT doc_id) AS n_docs, count(*) AS n
FROM {_WORDS} WHERE collection_id IS NOT NULL GROUP BY ALL"""

RATING_MEDIANS = """
SELECT item_id, count(*) AS n, median(rating) AS median_rating,
    arg_max(rating, (times, rating)) AS mode_rating
FROM (
    SELECT item_id, rating, count(*) OVER (PARTITION BY item_id, rating) AS times
    FROM ratings WHERE item_id IS NOT NULL AND isfinite(rating)
) GROUP BY ALL"""
