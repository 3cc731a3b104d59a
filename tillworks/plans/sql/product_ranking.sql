SELECT product_id, sum(quantity)::BIGINT AS orders_count FROM client_orders GROUP BY product_id
