-- Client orders with exact cents, and their time if it is usable.
SELECT
    *,
    (try_cast(total::VARCHAR AS DECIMAL(30, 2)) * 100)::HUGEINT AS cents,
    CASE
        WHEN regexp_full_match(ordered_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:\d\d){2}(\.\d{1,6})?')
            AND ordered_at >= '0001'
        THEN try_cast(ordered_at AS TIMESTAMP)
    END AS order_time
FROM client_orders
