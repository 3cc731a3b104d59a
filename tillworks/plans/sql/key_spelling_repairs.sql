WITH used AS (
    SELECT 'client_id' AS key_column, client_id AS found_value, cents FROM typed_sales
    UNION ALL
    SELECT 'product_id', product_id, cents FROM typed_sales
),
known AS (
    SELECT 'client_id' AS key_column, id AS value FROM shop_clients
    UNION
    SELECT 'product_id', product_id FROM stock_orders
)
SELECT
    used.key_column,
    found_value,
    min(alike.value) AS repaired_value,
    count(*) AS order_rows,
    sum(cents) / 100 AS revenue
FROM used
ANTI JOIN known same ON same.key_column = used.key_column AND same.value = found_value
JOIN known alike
    ON alike.key_column = used.key_column
    AND lower(trim(alike.value, ' ')) = nullif(lower(trim(found_value, ' ')), '')
GROUP BY used.key_column, found_value
HAVING count(DISTINCT alike.value) = 1
