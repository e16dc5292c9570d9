"""DuckDB SQL for the rating ingestion, deduplication and mean-centering queries."""

from lodesift.queries.common_sql import PARSED_LINES_CTE, item_model_ctes, latest

READ_RATINGS = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, line_no, status, user_id, item_id, rating, ts
FROM checked LEFT JOIN delivered USING (file_name, line_no)"""

RATING_FILE_AUDIT = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (status = 'valid') AS n_valid,
    count(*) FILTER (status = 'field_count') AS n_field_count,
    count(*) FILTER (status = 'empty_id') AS n_empty_id,
    count(*) FILTER (status = 'bad_rating') AS n_bad_rating,
    count(*) FILTER (status = 'bad_time') AS n_bad_time,
    min(line_no) FILTER (status <> 'valid') AS first_bad_line,
    bool_and(status = 'valid') AS accepted
FROM checked GROUP BY ALL"""

RATINGS_UPSERT = f"""
WITH {PARSED_LINES_CTE}, stored AS {latest()},
merged AS {latest("(FROM stored UNION ALL BY NAME FROM delivered)")}
SELECT merged.*, CASE
    WHEN stored.ts IS NULL THEN 'inserted'
    WHEN stored.ts = merged.ts AND stored.rating = merged.rating THEN 'unchanged'
    ELSE 'updated' END AS action
FROM merged LEFT JOIN stored USING (user_id, item_id)"""

LATEST_RATING = f"SELECT * FROM {latest()}"

ITEM_STATISTICS = f"WITH {item_model_ctes()} SELECT * FROM items"

ITEM_MEANS = f"WITH {item_model_ctes()} SELECT item_id, mean_rating FROM items"

CENTRED_RATINGS = (
    f"WITH {item_model_ctes()} SELECT user_id, item_id, centred FROM cells"
)

ITEM_NORMS = f"WITH {item_model_ctes()} SELECT item_id, norm FROM items"

TARGET_ROWS = (
    f"WITH {item_model_ctes(targets='target_items')} SELECT * FROM target_cells"
)
