"""DuckDB SQL for the expected contents of the output files."""

from lodesift.queries import neighbors_sql, ratings_sql, words_sql

WORD_COUNT_FILE = f"""
SELECT row_number() OVER (ORDER BY n DESC, word) AS line_no, word || chr(9) || n AS line_text
FROM ({words_sql.COMMON_WORDS})"""

SAVED_ITEM_STATISTICS = ratings_sql.ITEM_STATISTICS

RATING_REPORT = (
    f"SELECT target_id, user_id, rating FROM ({neighbors_sql.COMPLETED_ROWS})"
)
