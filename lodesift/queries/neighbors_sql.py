"""DuckDB SQL for the item-item collaborative filtering queries."""

from lodesift.queries.common_sql import (
    ACTIVE_RATINGS,
    COMPONENTS_CTE,
    PARSED_LINES_CTE,
    activity_filter_sql,
    item_model_ctes,
    latest,
    prediction_ctes,
    user_baskets_cte,
)

MOST_RATED_ITEM = "(SELECT item_id FROM items ORDER BY n_ratings DESC, item_id LIMIT 1)"

OBSERVED_AND_PREDICTED = """
SELECT target_id, user_id, rating, false AS is_predicted FROM target_cells
UNION ALL SELECT target_id, user_id, prediction, true FROM predictions"""

_TARGET_CTES = f"WITH {item_model_ctes(targets='target_items')}, {prediction_ctes()}"


def _nearest_neighbor_ctes(source: str) -> str:
    return f"""
    WITH {item_model_ctes(source)},
    nearest AS (
        SELECT target_id AS item_id, sims.item_id AS neighbor_id, row_number() OVER (
            PARTITION BY target_id ORDER BY round(sim, 9) DESC, sims.item_id
        )::INT AS rank, n_common, sim
        FROM sims WHERE target_id <> sims.item_id QUALIFY rank <= 50
    )"""


_NEAREST_NEIGHBOR_CTES = _nearest_neighbor_ctes(ACTIVE_RATINGS)

HOLDOUT_SPLIT_CTE = f"""
split AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, item_id DESC) AS age
    FROM {ACTIVE_RATINGS}
),
training AS (SELECT user_id, item_id, rating FROM split WHERE age > 1),
held_out AS (SELECT user_id, item_id, rating AS actual FROM split WHERE age = 1)"""

_COOCCURRENCE_CTES = f"""{user_baskets_cte()},
together AS (
    SELECT a.item_id, b.item_id AS other_id, count(*) AS n_common
    FROM baskets a JOIN baskets b USING (basket_id) WHERE a.item_id <> b.item_id GROUP BY ALL
)"""

CO_RATING_DOTS = f"{_TARGET_CTES} SELECT * FROM dots"

ITEM_SIMILARITY = f"{_TARGET_CTES} SELECT * FROM sims"

TOP_NEIGHBORS = f"{_TARGET_CTES} SELECT * FROM evidence WHERE rank <= 50"

PREDICT_RATINGS = f"""{_TARGET_CTES}
SELECT target_id, user_id, n_neighbors, prediction FROM predictions"""

NON_RATER_RATINGS = f"""{_TARGET_CTES}
SELECT target_id, user_id, item_id, centred
FROM (FROM (SELECT DISTINCT target_id FROM target_cells), cells)
ANTI JOIN target_cells USING (target_id, user_id)"""

COMPLETED_ROWS = f"{_TARGET_CTES} {OBSERVED_AND_PREDICTED}"

ALL_ITEM_NEIGHBORS = f"{_NEAREST_NEIGHBOR_CTES} SELECT * FROM nearest"

_UPDATED_ACTIVE_RATINGS = f"({activity_filter_sql(latest('(FROM ratings UNION ALL BY NAME FROM delivered)'), 25, 10)})"

NEIGHBOR_CHANGES = f"""
WITH {PARSED_LINES_CTE},
before AS ({ALL_ITEM_NEIGHBORS}), after AS ({_nearest_neighbor_ctes(_UPDATED_ACTIVE_RATINGS)} FROM nearest)
SELECT item_id, neighbor_id, before.rank AS old_rank, after.rank AS new_rank, after.sim AS new_sim
FROM before FULL JOIN after USING (item_id, neighbor_id) WHERE old_rank IS DISTINCT FROM new_rank"""

TOP_RECOMMENDATIONS = f"""{_NEAREST_NEIGHBOR_CTES},
offers AS (
    SELECT user_id, neighbor_id AS item_id, sum(sim * centred) / sum(sim) AS liking
    FROM cells JOIN nearest USING (item_id) GROUP BY 1, 2 HAVING count(*) >= 2
),
scores AS (
    SELECT user_id, item_id, mean_rating + liking AS score
    FROM offers ANTI JOIN cells USING (user_id, item_id) JOIN items USING (item_id)
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)::INT AS rank,
    item_id, score
FROM scores QUALIFY rank <= 10"""

HOLDOUT_PREDICTIONS = f"""
WITH {HOLDOUT_SPLIT_CTE}, {item_model_ctes("training")}, {prediction_ctes("held_out")}
SELECT user_id, item_id, actual, prediction FROM held_out LEFT JOIN predictions USING (user_id)"""

NEIGHBOR_COUNT_TUNING = f"""
WITH {HOLDOUT_SPLIT_CTE}, {item_model_ctes("training")}, {prediction_ctes("held_out", "[2, 3, 5, 10, 50]")}
SELECT k, count(prediction) AS n_predicted, sqrt(avg((prediction - actual) ** 2)) AS rmse,
    sqrt(avg((mean_rating - actual) ** 2)) AS baseline_rmse
FROM (SELECT unnest([2, 3, 5, 10, 50]) AS k)
LEFT JOIN (FROM predictions JOIN held_out USING (user_id)) USING (k) GROUP BY ALL"""

ITEM_FAMILIES = f"""
WITH RECURSIVE {item_model_ctes()},
nodes AS (SELECT item_id AS node FROM items),
links AS MATERIALIZED (SELECT target_id AS a, item_id AS b FROM sims WHERE round(sim, 9) >= 0.3),
{COMPONENTS_CTE}
SELECT node AS item_id, component AS family_id, size AS family_size FROM components"""

ALSO_RATED = f"""
WITH {_COOCCURRENCE_CTES}, alone AS (SELECT item_id, count(*) AS n FROM baskets GROUP BY ALL)
SELECT t.item_id, other_id,
    row_number() OVER (PARTITION BY t.item_id ORDER BY n_common DESC, other_id)::INT AS rank,
    n_common, n_common / (a.n + b.n - n_common) AS jaccard
FROM together t JOIN alone a ON a.item_id = t.item_id JOIN alone b ON b.item_id = other_id
WHERE n_common >= 2 QUALIFY rank <= 10"""

ITEM_PAGERANK = f"""
WITH RECURSIVE {_COOCCURRENCE_CTES},
links AS MATERIALIZED (
    SELECT *, n_common / sum(n_common) OVER (PARTITION BY item_id) AS share,
        count(DISTINCT item_id) OVER () AS n_items
    FROM together WHERE n_common >= 10
),
scores AS (
    SELECT 0 AS step, item_id, count(*) AS n_links, 1 / max(n_items) AS score
    FROM links GROUP BY item_id
    UNION ALL
    SELECT step + 1, other_id, count(*), 0.15 / max(n_items) + 0.85 * sum(score * share)
    FROM scores JOIN links USING (item_id) WHERE step < 20 GROUP BY step, other_id
)
SELECT item_id, n_links, score FROM scores WHERE step = 20"""
