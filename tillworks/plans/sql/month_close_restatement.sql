SELECT
    strftime(order_time, '%Y-%m') AS order_month,
    last_day(order_time) + 3 AS closed_on,
    count(*) AS order_rows,
    count(*) FILTER (delivered_on > last_day(order_time) + 3) AS late_rows,
    coalesce(sum(cents), 0) / 100 AS revenue,
    coalesce(sum(cents) FILTER (delivered_on > last_day(order_time) + 3), 0) / 100 AS late_revenue,
    list(delivered_on ORDER BY delivered_on)[(count(*) * 99 + 99) // 100] AS settled_on
FROM typed_sales
WHERE order_time IS NOT NULL
GROUP BY 1, 2
