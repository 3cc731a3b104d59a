SELECT
    strftime(order_time, '%Y-%m') AS order_month,
    nullif(lower(trim(h.country, ' ')), '') AS country,
    count(*) AS order_rows,
    sum(cents) / 100 AS revenue
FROM typed_sales o
LEFT JOIN client_history h
    ON h.client_id = o.client_id
    AND order_time::DATE >= valid_from
    AND order_time::DATE < coalesce(valid_until, 'infinity')
WHERE order_time IS NOT NULL
GROUP BY 1, 2
