WITH sizes AS (
    SELECT 'id' AS candidate, count(*) AS n FROM client_orders GROUP BY id
    UNION ALL
    SELECT 'client_id', count(*) FROM client_orders GROUP BY client_id
    UNION ALL
    SELECT 'product_id', count(*) FROM client_orders GROUP BY product_id
    UNION ALL
    SELECT 'product_month', count(*) FROM typed_sales GROUP BY product_id, month(order_time)
)
SELECT
    candidate,
    count(n) AS key_count,
    max(n) AS largest_rows,
    list(n ORDER BY n)[(count(*) + 1) // 2] AS median_rows,
    max(n) / sum(n) AS largest_share,
    count(*) FILTER (n * 15 > (SELECT count(*) FROM client_orders)) AS oversized_keys
FROM (SELECT unnest(['id', 'client_id', 'product_id', 'product_month']) AS candidate)
LEFT JOIN sizes USING (candidate)
GROUP BY candidate
