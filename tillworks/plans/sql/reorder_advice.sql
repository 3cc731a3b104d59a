WITH calendar AS (
    SELECT max(order_time)::DATE - unnest(range(91))::INT AS day
    FROM typed_sales
),
daily AS (
    SELECT product_id, day, sum(quantity)::DOUBLE AS units
    FROM typed_sales
    JOIN calendar ON order_time::DATE = day
    WHERE quantity > 0
    GROUP BY ALL
),
demand AS (
    SELECT
        product_id,
        list_resize(list(units), 91, 0) AS every_day,
        list_avg(every_day) AS daily_units,
        daily_units * 14 + 1.6448536269514722 * list_stddev_pop(every_day) * sqrt(14) AS reorder_point
    FROM daily
    GROUP BY product_id
)
SELECT
    product_id,
    balance,
    daily_units,
    greatest(balance, 0) / daily_units AS days_of_cover,
    ceil(reorder_point)::BIGINT AS reorder_point,
    greatest(ceil(reorder_point) - balance, 0)::BIGINT AS units_to_order
FROM demand
JOIN stock_reconciliation USING (product_id)
