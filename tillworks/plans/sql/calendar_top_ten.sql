WITH dated AS (
    SELECT *, dayname(order_time) AS weekday, monthname(order_time) AS month
    FROM typed_sales
    WHERE order_time IS NOT NULL
),
contenders (board, bucket, entity_id, measure) AS (
    SELECT 'weekday_total_items', weekday, product_id, sum(quantity)::DOUBLE FROM dated GROUP BY ALL
    UNION ALL
    SELECT 'weekday_total_orders', weekday, product_id, count(id) FROM dated GROUP BY ALL
    UNION ALL
    SELECT 'month_total_orders', month, client_id, count(id) FROM dated GROUP BY ALL
    UNION ALL
    SELECT 'month_total_spent', month, client_id, sum(cents) / 100 FROM dated GROUP BY ALL
)
SELECT
    board,
    bucket,
    row_number() OVER (
        PARTITION BY board, bucket ORDER BY measure DESC NULLS LAST, entity_id NULLS FIRST
    )::INT AS place,
    entity_id,
    measure
FROM contenders
QUALIFY place <= 10
