WITH monthly AS (
    SELECT date_trunc('month', order_time) AS month, product_id, sum(quantity)::BIGINT AS units
    FROM typed_sales
    WHERE order_time IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY units DESC, product_id) AS place
    FROM monthly
)
SELECT
    strftime(now.month, '%Y-%m') AS order_month,
    now.place::INT AS place,
    now.product_id,
    now.units,
    earlier.place AS previous_place,
    earlier.units AS previous_units
FROM ranked now
LEFT JOIN ranked earlier
    ON earlier.product_id = now.product_id AND earlier.month = now.month - INTERVAL 1 MONTH
WHERE now.place <= 10
