WITH best AS (
    SELECT
        client_id,
        count(id) AS total_transactions,
        sum(cents) / 100 AS total_amount,
        sum(quantity)::BIGINT AS total_products
    FROM typed_sales
    GROUP BY client_id
    ORDER BY sum(cents) DESC NULLS LAST, total_transactions, client_id NULLS FIRST
    LIMIT 10
)
SELECT client_id, name, gender, country, registration_date, best.* EXCLUDE (client_id)
FROM best
JOIN shop_clients ON id = client_id
