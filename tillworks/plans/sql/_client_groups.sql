-- Each listed client's tidied country and gender, from its latest record.
SELECT
    id AS client_id,
    nullif(lower(trim(country, ' ')), '') AS country,
    nullif(lower(trim(gender, ' ')), '') AS gender
FROM shop_clients c
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY delivered_on DESC, name DESC, c.gender DESC, c.country DESC
) = 1
