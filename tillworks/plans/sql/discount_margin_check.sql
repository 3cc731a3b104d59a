WITH prices AS (
    SELECT
        product_id,
        round_even(sum(cents) / sum(quantity), 0) AS price,
        round_even(price * 9 / 10, 0) AS offer
    FROM typed_sales
    WHERE quantity > 0 AND cents > 0
    GROUP BY product_id
),
costs AS (
    SELECT product_id, round_even(sum(cents) / sum(quantity), 0) AS cost
    FROM typed_stock
    WHERE quantity > 0 AND cents > 0
    GROUP BY product_id
)
SELECT
    product_id,
    price / 100 AS unit_price,
    cost / 100 AS unit_cost,
    offer / 100 AS discounted_price,
    (offer - cost) / 100 AS discounted_margin,
    offer >= cost AS covers_cost
FROM prices
JOIN costs USING (product_id)
