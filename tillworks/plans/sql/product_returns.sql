WITH dated AS (
    SELECT *, order_time::DATE AS day
    FROM typed_sales
    WHERE order_time IS NOT NULL AND product_id IS NOT NULL
),
traced AS (
    SELECT
        *,
        day - (
            SELECT max(p.day)
            FROM dated p
            WHERE p.client_id = r.client_id AND p.product_id = r.product_id
                AND p.quantity > 0 AND p.day <= r.day
        ) AS days_kept
    FROM dated r
    WHERE quantity < 0
),
sales AS (SELECT product_id, sum(greatest(quantity, 0))::BIGINT AS sold_units FROM dated GROUP BY 1)
SELECT
    product_id,
    sold_units,
    -sum(quantity)::BIGINT AS returned_units,
    -sum(quantity) / nullif(sold_units, 0) AS return_rate,
    count(*) AS return_rows,
    count(*) - count(days_kept) AS untraced_rows,
    avg(days_kept) AS mean_days_kept
FROM traced
JOIN sales USING (product_id)
GROUP BY product_id, sold_units
