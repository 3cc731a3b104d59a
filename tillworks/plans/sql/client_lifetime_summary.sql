WITH favourites AS (
    SELECT client_id, product_id AS favourite_product
    FROM client_orders
    WHERE product_id IS NOT NULL
    GROUP BY client_id, product_id
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, product_id) = 1
)
SELECT
    client_id,
    count(id) AS total_transactions,
    coalesce(sum(cents), 0) / 100 AS total_amount,
    coalesce(sum(quantity), 0)::BIGINT AS total_products,
    min(order_time) AS first_order_at,
    max(order_time) AS last_order_at,
    favourite_product
FROM registrations
LEFT JOIN typed_sales USING (client_id)
LEFT JOIN favourites USING (client_id)
GROUP BY client_id, favourite_product
