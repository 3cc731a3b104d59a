-- Each listed client's earliest real registration date.
SELECT
    id AS client_id,
    min(try_cast(registration_date AS DATE)) FILTER (
        regexp_full_match(registration_date, '\d{4}-\d\d-\d\d') AND registration_date >= '0001'
    ) AS registered_on
FROM shop_clients
WHERE id IS NOT NULL
GROUP BY id
