WITH priced AS (
    SELECT id, product_id, round_even(cents / quantity, 0) AS price
    FROM typed_sales
    WHERE product_id IS NOT NULL AND quantity > 0 AND cents IS NOT NULL
),
medians AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual
    FROM priced
    GROUP BY product_id
)
SELECT
    id AS order_id,
    product_id,
    price / 100 AS unit_price,
    usual / 100 AS usual_price,
    CASE WHEN price > 2 * usual THEN 'high' ELSE 'low' END AS direction
FROM priced
JOIN medians USING (product_id)
WHERE price > 2 * usual OR price < usual / 2
