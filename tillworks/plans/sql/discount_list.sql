SELECT
    * EXCLUDE (unit_cents),
    unit_cents / 100 AS unit_product_price,
    round_even(unit_cents * 9 / 10, 0) / 100 AS new_unit_product_price
FROM (
    SELECT
        product_id,
        sum(quantity)::BIGINT AS total_items_sold,
        count(id) AS total_registered_sales,
        round_even(sum(cents) / nullif(sum(quantity), 0), 0) AS unit_cents
    FROM typed_sales
    WHERE order_time >= (SELECT max(order_time) - INTERVAL 6 MONTH FROM typed_sales)
    GROUP BY product_id
    ORDER BY total_items_sold DESC NULLS LAST, product_id NULLS FIRST
    LIMIT 10
)
