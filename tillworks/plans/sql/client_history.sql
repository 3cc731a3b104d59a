WITH daily AS (
    SELECT *, [name, gender, country, registration_date] AS content
    FROM shop_clients
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, delivered_on
        ORDER BY name DESC, gender DESC, country DESC, registration_date DESC
    ) = 1
),
versions AS (
    SELECT *
    FROM daily
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY delivered_on)
)
SELECT
    id AS client_id,
    name,
    gender,
    country,
    registration_date,
    delivered_on AS valid_from,
    (
        SELECT min(later.delivered_on)
        FROM versions later
        WHERE later.id = versions.id AND later.delivered_on > versions.delivered_on
    ) AS valid_until
FROM versions
