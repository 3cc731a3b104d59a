WITH current_rows AS (
    SELECT *
    FROM typed_sales
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY delivered_on DESC, quantity DESC, cents DESC, product_id DESC, client_id DESC,
            ordered_at DESC
    ) = 1
),
sales AS (
    SELECT *, ordered_at[:7] AS order_month
    FROM current_rows
    LEFT JOIN client_groups USING (client_id)
    WHERE order_time IS NOT NULL
)
SELECT
    grouping(order_month, country, product_id)::INT AS level,
    order_month,
    country,
    product_id,
    count(*) AS order_count,
    count(DISTINCT client_id) AS buyers,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(cents), 0) / 100 AS revenue
FROM sales
GROUP BY CUBE (order_month, country, product_id)
HAVING count(*) > 0
