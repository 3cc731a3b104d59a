WITH incoming AS (SELECT product_id, sum(quantity) AS units FROM stock_orders GROUP BY 1),
outgoing AS (SELECT product_id, sum(quantity) AS units FROM client_orders GROUP BY 1),
costs AS (
    SELECT product_id, round_even(sum(cents) / sum(quantity), 0) AS unit_cents
    FROM typed_stock
    WHERE quantity > 0 AND cents > 0
    GROUP BY 1
)
SELECT
    product_id,
    coalesce(incoming.units, 0)::BIGINT AS bought,
    coalesce(outgoing.units, 0)::BIGINT AS sold,
    bought - sold AS balance,
    CASE
        WHEN incoming.product_id IS NULL THEN 'never_stocked'
        WHEN outgoing.product_id IS NULL THEN 'never_sold'
        WHEN balance < 0 THEN 'oversold'
        WHEN balance = 0 THEN 'sold_out'
        ELSE 'in_stock'
    END AS status,
    unit_cents / 100 AS unit_cost,
    balance * unit_cents / 100 AS stock_value
FROM incoming
FULL JOIN outgoing USING (product_id)
LEFT JOIN costs USING (product_id)
WHERE product_id IS NOT NULL
