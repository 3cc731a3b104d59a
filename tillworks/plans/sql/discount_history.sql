WITH periods AS (
    SELECT strftime(order_time, '%Y-%m') AS as_of_month, max(order_time) AS period_end
    FROM typed_sales
    WHERE order_time IS NOT NULL
    GROUP BY 1
),
products AS (
    SELECT
        as_of_month,
        product_id,
        sum(quantity)::BIGINT AS total_items_sold,
        round_even(sum(cents) / nullif(sum(quantity), 0), 0) AS unit_cents
    FROM periods
    JOIN typed_sales ON order_time BETWEEN period_end - INTERVAL 6 MONTH AND period_end
    GROUP BY ALL
)
SELECT
    as_of_month,
    row_number() OVER (
        PARTITION BY as_of_month ORDER BY total_items_sold DESC NULLS LAST, product_id NULLS FIRST
    )::INT AS place,
    product_id,
    total_items_sold,
    unit_cents / 100 AS unit_product_price,
    round_even(unit_cents * 9 / 10, 0) / 100 AS new_unit_product_price
FROM products
QUALIFY place <= 10
