WITH orders_in_context AS (
    SELECT
        o.*,
        count(id) OVER (PARTITION BY id) AS copies,
        r.client_id AS listed_id,
        r.registered_on,
        EXISTS (SELECT 1 FROM stock_orders s WHERE s.product_id = o.product_id) AS is_stocked
    FROM typed_sales o
    LEFT JOIN registrations r ON r.client_id = o.client_id
)
SELECT
    delivered_on,
    count(*) AS row_count,
    count(*) FILTER (id IS NULL) AS no_id,
    count(*) FILTER (copies > 1) AS shared_id,
    count(*) FILTER (listed_id IS NULL) AS unknown_client,
    count(*) FILTER (NOT is_stocked) AS unstocked_product,
    count(*) FILTER (quantity IS NULL OR quantity <= 0) AS bad_quantity,
    count(*) FILTER (total IS NULL OR NOT isfinite(total) OR total <= 0) AS bad_total,
    count(*) FILTER (order_time IS NULL) AS bad_time,
    count(*) FILTER (delivered_on - order_time::DATE > 7) AS delivered_late,
    count(*) FILTER (order_time::DATE < registered_on) AS before_registration
FROM orders_in_context
GROUP BY delivered_on
