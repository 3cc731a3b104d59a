SELECT
    product_id,
    count(*) AS order_rows,
    CASE
        WHEN count(*) >= 10 AND max(price) * 100 >= min(price) * 105
        THEN regr_slope(ln(quantity), ln(price / 100))
    END AS elasticity,
    pow(0.9, elasticity) AS uplift
FROM (SELECT *, round_even(cents / quantity, 0) AS price FROM typed_sales WHERE quantity > 0)
WHERE product_id IS NOT NULL AND price > 0
GROUP BY product_id
