"""DuckDB SQL for the frequent itemset and association rule queries."""

from lodesift.queries.common_sql import (
    CARTS,
    RULES_CTE,
    activity_filter_sql,
    mining,
    user_baskets_cte,
)


def _mining_ctes(source: str = "ratings", max_size: int = 4, scope: str = "0") -> str:
    return f"WITH RECURSIVE {user_baskets_cte(source, scope)}, {mining(max_size=max_size)}, {RULES_CTE}"


_UNBOUNDED_SIZE = 1000
_SELECT_ITEMSETS = (
    "SELECT k, array_to_string(items, ',') AS items, support FROM itemsets"
)

_GENERATED_CTE = """
generated AS (
    SELECT a.k + 1 AS k, list_append(a.items, b.items[-1]) AS items
    FROM itemsets a JOIN itemsets b ON a.items[:-2] = b.items[:-2] AND a.items[-1] < b.items[-1]
    WHERE a.k IN (2, 3)
)"""

_CANDIDATES_CTE = f"""{_GENERATED_CTE},
candidates AS (
    SELECT k, items FROM (SELECT *, unnest(items) AS left_out FROM generated)
    WHERE list_filter(items, lambda item: item <> left_out) IN (SELECT items FROM itemsets)
    GROUP BY ALL HAVING count(*) = k
)"""

READ_BASKETS = f"""
SELECT basket_id, string_agg(item_id, ',' ORDER BY item_id) AS items, count(*)::INT AS n_items
FROM {CARTS} GROUP BY ALL"""

FREQUENT_ITEMS = (
    f"{_mining_ctes(max_size=1)} SELECT items[1] AS item_id, support FROM itemsets"
)

FREQUENT_PAIRS = f"{_mining_ctes(max_size=2)} {_SELECT_ITEMSETS} WHERE k = 2"

FREQUENT_ITEMSETS = f"{_mining_ctes()} {_SELECT_ITEMSETS}"

ITEMSET_LEVEL_COUNTS = f"""{_mining_ctes()}
SELECT k, count(items) AS n FROM (SELECT unnest([1, 2, 3, 4]) AS k) LEFT JOIN itemsets USING (k)
GROUP BY ALL"""

ALL_SIZE_ITEMSETS = f"{_mining_ctes(max_size=_UNBOUNDED_SIZE)} {_SELECT_ITEMSETS}"

CLOSED_ITEMSETS = f"""{_mining_ctes(max_size=_UNBOUNDED_SIZE)},
extensions AS (
    SELECT items, max(n) AS best FROM (
        SELECT items, item_id, count(*) AS n FROM held JOIN baskets USING (basket_id)
        WHERE NOT list_contains(items, item_id) GROUP BY ALL
    ) GROUP BY ALL
)
SELECT k, array_to_string(items, ',') AS items, support, coalesce(best, 0) < 10 AS is_maximal
FROM itemsets LEFT JOIN extensions USING (items) WHERE coalesce(best, 0) < support"""

_FIRST_RATING_TIMES = """(
    SELECT user_id, item_id, min(ts) AS ts FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)"""

RATING_SEQUENCES = f"""
WITH RECURSIVE histories AS ({activity_filter_sql(_FIRST_RATING_TIMES, 10, 5)}),
followed AS (
    SELECT user_id, [item_id] AS items, ts AS reached FROM histories
    UNION ALL
    SELECT user_id, list_append(items, item_id), ts FROM followed JOIN histories USING (user_id)
    WHERE len(items) < 4 AND ts > reached QUALIFY count(*) OVER (PARTITION BY items, item_id) >= 10
),
counts AS (SELECT items, count(*) AS support FROM followed GROUP BY ALL)
SELECT len(whole.items)::INT AS k, array_to_string(whole.items, ',') AS items, whole.support,
    whole.support / shorter.support AS confidence
FROM counts whole JOIN counts shorter ON shorter.items = whole.items[:-2]"""

_RATINGS_BEFORE_REFRESH = (
    "(FROM ratings WHERE loaded_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')"
)

ITEMSET_REFRESH = f"""
SELECT k, items, before.support AS old_support, after.support AS new_support
FROM ({FREQUENT_ITEMSETS}) after LEFT JOIN ({_mining_ctes(_RATINGS_BEFORE_REFRESH)} {_SELECT_ITEMSETS}) before
    USING (k, items)
WHERE old_support IS DISTINCT FROM new_support"""

PAIR_CANDIDATES = f"""{_mining_ctes(max_size=1)}
SELECT a.items[1] || ',' || b.items[1] AS items, count(*) AS support
FROM held a JOIN held b ON a.basket_id = b.basket_id AND a.items[1] < b.items[1]
GROUP BY ALL"""

PREFIX_CANDIDATES = f"""{_mining_ctes(max_size=3)}, {_GENERATED_CTE}
SELECT array_to_string(items, ',') AS items FROM generated WHERE k = 4"""

PRUNED_CANDIDATES = f"""{_mining_ctes(max_size=3)}, {_CANDIDATES_CTE},
counts AS (
    SELECT list_append(items, item_id) AS items, count(*) AS n
    FROM held JOIN baskets USING (basket_id) WHERE len(items) > 1 AND item_id > items[-1] GROUP BY 1
)
SELECT k, array_to_string(items, ',') AS items, coalesce(n, 0) AS support,
    support >= 10 AS is_frequent
FROM candidates LEFT JOIN counts USING (items)"""

CANDIDATE_LEVEL_COUNTS = f"""{_mining_ctes()}, {_CANDIDATES_CTE},
small AS (
    SELECT 1 AS k, count(DISTINCT item_id) AS n FROM baskets
    UNION ALL SELECT 2, count(*) * (count(*) - 1) // 2 FROM itemsets WHERE k = 1
)
SELECT size AS k,
    coalesce(n, (SELECT count(*) FROM generated WHERE k = size)) AS n_generated,
    coalesce(n, (SELECT count(*) FROM candidates WHERE k = size)) AS n_candidates,
    (SELECT count(*) FROM itemsets WHERE k = size) AS n_frequent
FROM (SELECT unnest([1, 2, 3, 4]) AS size) LEFT JOIN small ON small.k = size"""

TRIMMED_BASKETS = f"""{_mining_ctes(max_size=3)},
pairs AS (SELECT basket_id, items[1] AS a, items[2] AS b FROM held WHERE len(items) = 2),
live AS (
    SELECT 2 AS k, basket_id FROM held WHERE len(items) = 1 GROUP BY ALL HAVING count(*) > 1
    UNION
    SELECT 3, x.basket_id FROM pairs x JOIN pairs y ON x.basket_id = y.basket_id AND x.b = y.a
    JOIN pairs z ON z.basket_id = x.basket_id AND z.a = x.a AND z.b = y.b
),
useful AS (SELECT DISTINCT k, unnest(items) AS item_id FROM itemsets),
kept AS (FROM baskets JOIN useful USING (item_id))
SELECT k, basket_id AS user_id, coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS items,
    count(item_id)::INT AS n_items
FROM live LEFT JOIN kept USING (k, basket_id) GROUP BY k, basket_id"""

CANDIDATE_SUPPORT = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY candidate_id)::INT AS n_items
    FROM (SELECT DISTINCT candidate_id, unnest(item_ids) AS item_id FROM candidate_sets)
    WHERE item_id IS NOT NULL
)
SELECT candidate_id, n_items, count(*) FILTER (n_held = n_items) AS support,
    support >= 2 AS is_frequent
FROM (
    SELECT candidate_id, n_items, basket_id, count(basket_id) AS n_held
    FROM members LEFT JOIN {CARTS} USING (item_id) GROUP BY ALL
) GROUP BY candidate_id, n_items"""

ASSOCIATION_RULES = f"""{_mining_ctes()}
SELECT k, antecedent, consequent, support, confidence, interest FROM rules"""

CATEGORY_RULES = f"""{_mining_ctes(scope="category")}
SELECT scope AS category, antecedent, consequent, support, confidence, interest
FROM rules WHERE k = 4"""

ITEMSET_REPORT = f"""{_mining_ctes()}
SELECT size::BIGINT AS line_no,
    size || '-set count: ' || (SELECT count(*) FROM itemsets WHERE k = size) AS line
FROM (SELECT unnest([1, 2, 3, 4]) AS size)
UNION ALL
SELECT 4 + row_number() OVER (ORDER BY line), line FROM (
    SELECT '(' || array_to_string(rest, ', ') || ') --> ' || consequent AS line
    FROM rules WHERE k = 4)"""

SUPPORT_SWEEP = f"""{_mining_ctes()}
SELECT min_support, size AS k,
    (SELECT count(*) FROM itemsets WHERE k = size AND support >= min_support) AS n_itemsets,
    (SELECT count(*) FROM rules WHERE k = size AND support >= min_support) AS n_rules
FROM (
    SELECT *, unnest([1, 2, 3, 4]) AS size FROM (SELECT unnest([10, 20, 50, 100]) AS min_support)
)"""

BASKET_COMPLETION = f"""{_mining_ctes()},
carts AS {CARTS},
subsets AS (
    SELECT basket_id, [item_id] AS rest FROM carts
    UNION ALL
    SELECT basket_id, list_append(rest, item_id) FROM subsets JOIN carts USING (basket_id)
    WHERE len(rest) < 3 AND item_id > rest[-1]
),
offers AS (
    SELECT basket_id, consequent AS item_id, max(confidence) AS confidence
    FROM subsets JOIN rules USING (rest) GROUP BY ALL
)
SELECT basket_id,
    row_number() OVER (PARTITION BY basket_id ORDER BY confidence DESC, item_id)::INT AS rank,
    item_id, confidence
FROM offers ANTI JOIN carts USING (basket_id, item_id) QUALIFY rank <= 3"""

RULE_BACKTEST = f"""{_mining_ctes("(FROM ratings WHERE ts < 1704067200)")},
later AS (
    SELECT DISTINCT user_id AS basket_id, item_id AS consequent, 1 AS hit
    FROM ratings WHERE ts >= 1704067200
),
had AS (SELECT basket_id, item_id AS consequent, 1 AS already FROM baskets)
SELECT antecedent, consequent, confidence, count(*) FILTER (already IS NULL) AS n_open,
    count(hit) FILTER (already IS NULL) AS n_hits
FROM rules JOIN held ON held.items = rest
LEFT JOIN had USING (basket_id, consequent) LEFT JOIN later USING (basket_id, consequent)
WHERE k = 4 GROUP BY ALL"""
