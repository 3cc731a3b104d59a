WITH priced AS (
    SELECT *, round_even(cents / quantity, 0) AS price
    FROM typed_sales
    WHERE product_id IS NOT NULL AND quantity > 0 AND cents > 0 AND order_time IS NOT NULL
),
medians AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual
    FROM priced
    GROUP BY product_id
),
weeks AS (
    SELECT
        product_id,
        date_trunc('week', order_time)::DATE AS week_start,
        usual / 100 AS usual_price,
        round_even(sum(cents) / sum(quantity), 0) / 100 AS week_price,
        sum(quantity)::BIGINT AS units,
        avg((price * 100 <= usual * 95)::INT) > 0.5 AS is_drop
    FROM priced
    JOIN medians USING (product_id)
    GROUP BY product_id, week_start, usual
),
ordinary AS (SELECT product_id, avg(units) FILTER (NOT is_drop) AS usual_units FROM weeks GROUP BY 1)
SELECT weeks.* EXCLUDE (is_drop), units / usual_units AS lift
FROM weeks
JOIN ordinary USING (product_id)
WHERE is_drop
