WITH lots AS (
    SELECT
        product_id,
        sum(quantity) AS lot_units,
        sum(cents) AS lot_cents,
        sum(sum(quantity)) OVER (PARTITION BY product_id ORDER BY day) - sum(quantity) AS lot_start
    FROM (SELECT *, order_time::DATE AS day FROM typed_stock)
    WHERE day IS NOT NULL AND quantity > 0 AND cents > 0
    GROUP BY product_id, day
),
months AS (
    SELECT
        product_id,
        order_month,
        sum(quantity)::BIGINT AS units,
        sum(cents) AS cents,
        sum(sum(quantity)) OVER (PARTITION BY product_id ORDER BY order_month) AS sold
    FROM (SELECT *, strftime(order_time, '%Y-%m') AS order_month FROM typed_sales)
    WHERE product_id IS NOT NULL AND order_month IS NOT NULL AND quantity > 0 AND cents > 0
    GROUP BY product_id, order_month
),
draws AS (
    SELECT
        months.*,
        least(greatest(sold - lot_start, 0), lot_units) AS gone_after,
        least(greatest(sold - units - lot_start, 0), lot_units) AS gone_before,
        round_even(gone_after * lot_cents / lot_units, 0)
            - round_even(gone_before * lot_cents / lot_units, 0) AS cost
    FROM months
    LEFT JOIN lots USING (product_id)
)
SELECT
    product_id,
    order_month,
    units,
    (units - sum(gone_after - gone_before))::BIGINT AS uncovered_units,
    cents / 100 AS revenue,
    coalesce(sum(cost), 0) / 100 AS cost_of_goods,
    (cents - coalesce(sum(cost), 0)) / 100 AS gross_margin
FROM draws
GROUP BY product_id, order_month, units, cents
