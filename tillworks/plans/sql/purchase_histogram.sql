SELECT purchases_count, count(client_id) AS clients_count
FROM (SELECT client_id, count(id) AS purchases_count FROM client_orders GROUP BY client_id)
GROUP BY purchases_count
