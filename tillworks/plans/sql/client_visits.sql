WITH dated AS (
    SELECT *, order_time - lag(order_time) OVER (PARTITION BY client_id ORDER BY order_time) AS pause
    FROM typed_sales
    WHERE client_id IS NOT NULL AND order_time IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTES)
            OVER (PARTITION BY client_id ORDER BY order_time) AS visit_no
    FROM dated
)
SELECT
    client_id,
    visit_no,
    min(order_time) AS started_at,
    max(order_time) AS ended_at,
    count(*) AS order_rows,
    count(DISTINCT product_id) AS product_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(cents), 0) / 100 AS amount
FROM numbered
GROUP BY client_id, visit_no
