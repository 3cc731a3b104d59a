SELECT id, name, gender, country, registration_date, delivered_on FROM shop_clients
