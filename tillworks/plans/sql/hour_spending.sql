SELECT
    strftime(order_time, '%H') AS hour,
    round_even(sum(cents) / count(cents), 0) / 100 AS average_spending,
    min(cents) / 100 AS min_spending,
    max(cents) / 100 AS max_spending
FROM typed_sales
GROUP BY 1
