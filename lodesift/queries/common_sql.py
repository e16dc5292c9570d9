"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They favour obvious correctness over performance and are independent of the Spark implementation.
"""


def activity_filter_sql(
    source: str, min_item_users: int, min_user_items: int, scope: str = "0"
) -> str:
    """Build a query for the rows of ``source`` that pass both activity filters."""
    return f"""
    SELECT * FROM (
        SELECT * FROM {source}
        QUALIFY count(*) OVER (PARTITION BY {scope}, item_id) >= {min_item_users}
    ) QUALIFY count(*) OVER (PARTITION BY {scope}, user_id) >= {min_user_items}"""


def user_baskets_cte(source: str = "ratings", scope: str = "0") -> str:
    """Build the ``baskets(scope, basket_id, item_id)`` CTE from the interactions in ``source``."""
    interactions_sql = f"""(
        SELECT DISTINCT {scope} AS scope, user_id, item_id FROM {source}
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"""
    filtered_sql = activity_filter_sql(interactions_sql, 10, 5, "scope")
    return f"baskets AS (SELECT scope, user_id AS basket_id, item_id FROM ({filtered_sql}))"


def mining(min_support: int = 10, max_size: int = 4) -> str:
    """Build the ``itemsets`` and ``held`` (baskets containing each set) CTEs from ``baskets``."""
    return f"""
    held AS (
        SELECT scope, basket_id, [item_id] AS items FROM baskets
        QUALIFY count(*) OVER (PARTITION BY scope, item_id) >= {min_support}
        UNION ALL
        SELECT scope, basket_id, list_append(items, item_id)
        FROM held JOIN baskets USING (scope, basket_id)
        WHERE len(items) < {max_size} AND item_id > items[-1]
        QUALIFY count(*) OVER (PARTITION BY scope, items, item_id) >= {min_support}
    ),
    itemsets AS (
        SELECT scope, len(items)::INT AS k, items, count(*) AS support FROM held GROUP BY ALL
    )"""


RULES_CTE = """
    rules AS (
        SELECT *, confidence - single_support / n_baskets AS interest FROM (
            SELECT whole.scope, whole.k, rest.items AS rest, consequent, whole.support, n_baskets,
                array_to_string(rest.items, ',') AS antecedent,
                whole.support / rest.support AS confidence, single.support AS single_support
            FROM (SELECT *, unnest(items) AS consequent FROM itemsets) whole
            JOIN itemsets rest ON rest.scope = whole.scope
                AND rest.items = list_filter(whole.items, lambda item: item <> consequent)
            JOIN itemsets single ON single.scope = whole.scope AND single.items = [consequent]
            JOIN (SELECT scope, count(DISTINCT basket_id) AS n_baskets FROM baskets GROUP BY ALL) n
                ON n.scope = whole.scope
        ) WHERE confidence >= 0.05::DOUBLE AND interest >= 0.02::DOUBLE
    )"""

CARTS = r"""(
    SELECT DISTINCT 0 AS scope, basket_id, trim(field, e' \t') AS item_id
    FROM (SELECT basket_id, unnest(string_split(line_text, ',')) AS field FROM basket_lines)
    WHERE item_id <> '')"""

PARSED_LINES_CTE = r"""
    fields AS (
        SELECT file_name, line_no,
            list_transform(string_split(line_text, ','), lambda field: trim(field, e' \t')) AS f
        FROM rating_lines
    ),
    checked AS (
        SELECT *, CASE
            WHEN len(f) <> 4 THEN 'field_count'
            WHEN f[1] = '' OR f[2] = '' THEN 'empty_id'
            WHEN NOT regexp_full_match(f[3], '-?[0-9]+([.][0-9]+)?') THEN 'bad_rating'
            WHEN NOT regexp_full_match(f[4], '-?[0-9]{1,18}') THEN 'bad_time'
            ELSE 'valid' END AS status
        FROM fields
    ),
    delivered AS (
        SELECT file_name, line_no, f[1] AS user_id, f[2] AS item_id,
            try_cast(f[3] AS DOUBLE) AS rating, try_cast(f[4] AS BIGINT) AS ts
        FROM checked WHERE status = 'valid'
    )"""


def latest(source: str = "ratings") -> str:
    """Build a subquery for the latest rating per user and item in ``source``."""
    return f"""(
    SELECT user_id, item_id, rating, ts FROM {source}
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) = 1)"""


ACTIVE_RATINGS = f"({activity_filter_sql(latest(), 25, 10)})"


def item_model_ctes(source: str = ACTIVE_RATINGS, targets: str = "items") -> str:
    """Build the ``cells`` and ``items`` CTEs, plus ``dots`` and ``sims`` for ``targets``."""
    return f"""
    cells AS (
        SELECT *, rating - avg(rating) OVER (PARTITION BY item_id) AS centred FROM {source}
    ),
    items AS (
        SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
            sqrt(sum(centred * centred)) AS norm
        FROM cells GROUP BY ALL
    ),
    target_cells AS (
        SELECT item_id AS target_id, user_id, rating, centred FROM cells
        WHERE item_id IN (SELECT item_id FROM {targets})
    ),
    dots AS (
        SELECT target_id, item_id, count(*) AS n_common, sum(t.centred * c.centred) AS dot
        FROM target_cells t JOIN cells c USING (user_id) GROUP BY ALL
    ),
    sims AS (
        SELECT dots.*, dot / (t.norm * i.norm) AS sim
        FROM dots JOIN items t ON t.item_id = target_id JOIN items i ON i.item_id = dots.item_id
        WHERE n_common >= 2 AND t.norm > 0 AND i.norm > 0 AND sim > 1e-12
    )"""


def prediction_ctes(
    requests: str | None = None, neighborhood_sizes: str = "[50]"
) -> str:
    """Build the ``evidence`` and ``predictions`` CTEs for unrated items.

    These must follow the CTEs from :func:`item_model_ctes`.
    """
    rated_neighbors_sql = "cells JOIN sims USING (item_id)"
    if requests:
        rated_neighbors_sql = f"""(SELECT DISTINCT user_id, item_id AS target_id FROM {requests})
            JOIN cells USING (user_id) JOIN sims USING (target_id, item_id)"""
    return f"""
    evidence AS (
        SELECT target_id, user_id, row_number() OVER (
            PARTITION BY target_id, user_id ORDER BY round(sim, 9) DESC, centred DESC, item_id
        )::INT AS rank, item_id, sim, centred
        FROM (SELECT * FROM {rated_neighbors_sql}) ANTI JOIN target_cells USING (target_id, user_id)
    ),
    predictions AS (
        SELECT k, target_id, user_id, mean_rating, count(*)::INT AS n_neighbors,
            mean_rating + sum(sim * centred) / sum(sim) AS prediction
        FROM (SELECT *, unnest({neighborhood_sizes}) AS k FROM evidence) JOIN items ON items.item_id = target_id
        WHERE rank <= k GROUP BY k, target_id, user_id, mean_rating HAVING count(*) >= 2
    )"""


def explode_words_sql(text_expr: str) -> str:
    """Build an expression that explodes ``text_expr`` into one row per lowercase word."""
    return rf"unnest(regexp_extract_all(lower({text_expr}), '[^ \t\n\v\f\r]+'))"


# DuckDB regexes do not support lookbehind, so insert a newline marker after each phrase match.
PHRASE_MATCHES_EXPR = r"""regexp_extract_all(
    regexp_replace(lower(line_text), '\bi feel[ \t\v\f]', '\0' || chr(10), 'g'), '\n(\w+)', 1)"""


def shingle_ctes(table: str) -> str:
    """Build the ``shingles(doc_id, shingle)`` and ``sizes`` CTEs for all documents in ``table``."""
    return f"""
    characters AS (
        SELECT doc_id, unnest(points) AS point, generate_subscripts(points, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all(text, '(?s).') AS points FROM {table})
    ),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(point, '') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) AS shingle
        FROM characters QUALIFY length(shingle) = 5
    ),
    sizes AS (
        SELECT doc_id, count(shingle) AS size FROM {table} LEFT JOIN shingles USING (doc_id)
        GROUP BY ALL
    )"""


COMPONENTS_CTE = """
    reached AS (
        SELECT node, node AS other FROM nodes
        UNION
        SELECT node, b FROM reached JOIN (FROM links UNION SELECT b, a FROM links) ON a = other
    ),
    components AS (
        SELECT node, component, count(*) OVER (PARTITION BY component) AS size
        FROM (SELECT node, min(other) AS component FROM reached GROUP BY ALL)
    )"""
