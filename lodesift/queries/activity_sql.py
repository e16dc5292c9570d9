"""DuckDB reference SQL for the activity queries."""

from lodesift.queries.common_sql import activity_filter_sql, user_baskets_cte

DISTINCT_INTERACTIONS = """
SELECT DISTINCT user_id, item_id FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL"""

WITHOUT_RARE_ITEMS = activity_filter_sql(f"({DISTINCT_INTERACTIONS})", 10, 0)

WITHOUT_INACTIVE_USERS = activity_filter_sql(f"({DISTINCT_INTERACTIONS})", 10, 5)

BUILD_BASKETS = f"""
WITH {user_baskets_cte()}
SELECT basket_id AS user_id, string_agg(item_id, ',' ORDER BY item_id) AS items,
    count(*)::INT AS n_items
FROM baskets GROUP BY ALL"""

ACTIVITY_CORE = f"""
WITH RECURSIVE passes AS (
    SELECT user_id, item_id, false AS is_stable FROM ({DISTINCT_INTERACTIONS})
    UNION ALL
    SELECT user_id, item_id, bool_and(stays) OVER () FROM (
        SELECT *, count(*) OVER (PARTITION BY item_id) >= 10
            AND count(*) OVER (PARTITION BY user_id) >= 5 AS stays
        FROM passes WHERE NOT is_stable
    ) QUALIFY stays
)
SELECT user_id, item_id FROM passes WHERE is_stable"""

ACTIVITY_FUNNEL = """
WITH pairs AS (
    SELECT *, count(*) OVER (PARTITION BY category, item_id) >= 10 AS is_common FROM (
        SELECT DISTINCT category, user_id, item_id FROM ratings
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL)
),
judged AS (
    SELECT *, is_common AND count_if(is_common) OVER (PARTITION BY category, user_id) >= 5 AS stays
    FROM pairs
)
SELECT category, n_raw, count(user_id) AS n_pairs,
    count(DISTINCT item_id) FILTER (NOT is_common) AS items_dropped,
    count(*) FILTER (is_common) AS pairs_after_items,
    count(DISTINCT user_id) FILTER (is_common AND NOT stays) AS users_dropped,
    count(*) FILTER (stays) AS pairs_left,
    count(DISTINCT user_id) FILTER (stays) AS users_left,
    count(DISTINCT item_id) FILTER (stays) AS items_left
FROM (SELECT category, count(*) AS n_raw FROM ratings GROUP BY ALL)
LEFT JOIN judged USING (category)
GROUP BY ALL"""
