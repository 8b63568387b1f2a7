SELECT service_name, count(*) AS orders_count FROM ticket_orders
GROUP BY service_name HAVING count(*) < 10 ORDER BY orders_count
