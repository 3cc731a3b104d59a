SELECT client_id AS invalid_client_id, id AS order_id
FROM client_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_clients c WHERE c.id = o.client_id)
