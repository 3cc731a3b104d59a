WITH moves AS (
    SELECT product_id, order_time::DATE AS day, quantity FROM typed_stock
    UNION ALL
    SELECT product_id, order_time::DATE, -quantity FROM typed_sales
),
balances AS (
    SELECT product_id, day, sum(sum(quantity)) OVER (PARTITION BY product_id ORDER BY day) AS balance
    FROM moves
    WHERE product_id IS NOT NULL AND day IS NOT NULL AND quantity IS NOT NULL
    GROUP BY product_id, day
),
outlook AS (
    SELECT
        *,
        min(day) FILTER (balance >= 0) OVER (
            PARTITION BY product_id ORDER BY day DESC
        ) AS recovered_on
    FROM balances
)
SELECT product_id, min(day) AS short_from, recovered_on, min(balance)::BIGINT AS worst_balance
FROM outlook
WHERE balance < 0
GROUP BY product_id, recovered_on
