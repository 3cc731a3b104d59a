SELECT
    country,
    gender,
    count(DISTINCT c.client_id) AS client_count,
    count(DISTINCT o.client_id) AS buyer_count,
    count(o.id) AS total_transactions,
    coalesce(sum(cents), 0) / 100 AS total_amount
FROM client_groups c
LEFT JOIN typed_sales o ON o.client_id = c.client_id
GROUP BY country, gender
