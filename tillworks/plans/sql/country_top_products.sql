SELECT
    country,
    row_number() OVER (PARTITION BY country ORDER BY sum(quantity) DESC, product_id)::INT AS place,
    product_id,
    sum(quantity)::BIGINT AS units
FROM client_orders
LEFT JOIN client_groups USING (client_id)
WHERE product_id IS NOT NULL AND quantity IS NOT NULL
GROUP BY country, product_id
QUALIFY place <= 10
