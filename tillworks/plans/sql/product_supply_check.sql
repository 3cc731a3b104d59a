SELECT product_id, total_bought, total_sold, total_bought >= total_sold AS is_valid
FROM (SELECT product_id, sum(quantity)::BIGINT AS total_bought FROM stock_orders GROUP BY 1)
JOIN (SELECT product_id, sum(quantity)::BIGINT AS total_sold FROM client_orders GROUP BY 1)
    USING (product_id)
