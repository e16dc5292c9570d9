"""DuckDB SQL for the matrix queries."""

_IN_BOUNDS_PREDICATE = """i >= 0 AND j >= 0
    AND if(matrix_label IN ('m', 'M'), i < m_rows AND j < m_cols, i < n_rows AND j < n_cols)"""


def _product_ctes(source: str) -> str:
    return f"""
    entries AS (
        SELECT *, matrix_label IN ('m', 'M') AS in_m
        FROM {source} JOIN matrix_shapes USING (product_id)
        WHERE m_rows > 0 AND m_cols > 0 AND n_cols > 0 AND m_cols = n_rows
            AND matrix_label IS NOT NULL AND isfinite(value) AND value <> 0 AND {_IN_BOUNDS_PREDICATE}
    ),
    products AS (
        SELECT m.product_id, m.i, n.j, sum(m.value * n.value) AS value
        FROM entries m JOIN entries n ON m.product_id = n.product_id AND m.j = n.i
        WHERE m.in_m AND NOT n.in_m GROUP BY ALL
    )"""


OPERAND_AUDIT = f"""
WITH judged AS (
    SELECT c.product_id, i, j, matrix_label IN ('m', 'M') AS in_m, {_IN_BOUNDS_PREDICATE} AS is_inside,
        (matrix_label NOT NULL AND i NOT NULL AND j NOT NULL AND isfinite(cell_value)) IS TRUE
            AS is_usable,
        CASE WHEN s.product_id IS NULL THEN 'no_shape'
            WHEN (m_rows > 0 AND m_cols > 0 AND n_rows > 0 AND n_cols > 0) IS NOT TRUE
                THEN 'bad_shape'
            WHEN m_cols <> n_rows THEN 'mismatch' ELSE 'ok' END AS status
    FROM matrix_cells c LEFT JOIN matrix_shapes s ON c.product_id = s.product_id
)
SELECT product_id, status, count(*) AS n_cells, count(*) FILTER (NOT is_usable) AS n_unusable,
    CASE status WHEN 'ok' THEN count(*) FILTER (is_usable AND NOT is_inside) END AS n_outside,
    CASE status WHEN 'ok' THEN count(*) FILTER (is_usable AND is_inside)
        - count(DISTINCT (in_m, i, j)) FILTER (is_usable AND is_inside) END AS n_repeats
FROM judged GROUP BY product_id, status"""

SPARSE_PRODUCTS = f"""
WITH {_product_ctes("(SELECT *, cell_value AS value FROM matrix_cells)")} SELECT * FROM products"""

DENSE_COORDINATES = """
SELECT * FROM (
    SELECT product_id, matrix_label, i, generate_subscripts(row_values, 1) - 1 AS j,
        unnest(row_values) AS value
    FROM matrix_rows
) WHERE isfinite(value) AND value <> 0"""

DENSE_PRODUCTS = f"""
WITH {_product_ctes(f"({DENSE_COORDINATES})")},
shown AS (
    SELECT product_id, i, unnest(range(n_cols)) AS j FROM entries WHERE in_m
    UNION SELECT product_id, unnest(range(m_rows)), j FROM entries WHERE NOT in_m
)
SELECT product_id, i, j, coalesce(value, 0) AS value
FROM shown LEFT JOIN products USING (product_id, i, j)"""

GRAM_MATRIX = """
WITH cells AS (
    SELECT vec_id, place, if(isfinite(element), element::DOUBLE, 0) AS value FROM (
        SELECT vec_id, generate_subscripts(embedding, 1) - 1 AS place, unnest(embedding) AS element
        FROM embeddings)
)
SELECT a.place AS i, b.place AS j, sum(a.value * b.value) AS value
FROM cells a JOIN cells b USING (vec_id) GROUP BY ALL"""
