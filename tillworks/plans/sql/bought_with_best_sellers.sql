WITH purchases AS (
    SELECT client_id, product_id, sum(quantity) AS units
    FROM client_orders
    WHERE client_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
    GROUP BY ALL
),
products AS (
    SELECT product_id, sum(units) AS units, count(*) AS buyers FROM purchases GROUP BY product_id
),
shared AS (
    SELECT a.product_id AS best_seller, b.product_id, count(*) AS shared_buyers
    FROM purchases a
    JOIN purchases b ON a.client_id = b.client_id AND a.product_id <> b.product_id
    WHERE a.product_id IN (SELECT product_id FROM products ORDER BY units DESC, product_id LIMIT 10)
    GROUP BY ALL
)
SELECT
    best_seller,
    row_number() OVER (
        PARTITION BY best_seller ORDER BY shared_buyers DESC, shared.product_id
    )::INT AS place,
    shared.product_id,
    shared_buyers,
    shared_buyers / sqrt(a.buyers * b.buyers) AS similarity
FROM shared
JOIN products a ON a.product_id = best_seller
JOIN products b ON b.product_id = shared.product_id
QUALIFY place <= 10
