WITH products AS (
    SELECT product_id, sum(cents) AS cents
    FROM typed_sales
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING sum(cents) > 0
),
ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS place,
        sum(cents) OVER best_first AS so_far,
        sum(cents) OVER () AS everything
    FROM products
    WINDOW best_first AS (ORDER BY cents DESC, product_id)
)
SELECT
    product_id,
    cents / 100 AS revenue,
    place,
    so_far / everything AS running_share,
    CASE
        WHEN (so_far - cents) * 100 < everything * 80 THEN 'A'
        WHEN (so_far - cents) * 100 < everything * 95 THEN 'B'
        ELSE 'C'
    END AS revenue_class
FROM ranked
