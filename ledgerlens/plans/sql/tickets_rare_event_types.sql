SELECT s.event_type_main, count(DISTINCT o.order_id) AS orders_count
FROM ticket_orders o JOIN shows s ON o.event_id = s.event_id
GROUP BY s.event_type_main HAVING count(DISTINCT o.order_id) < 50 ORDER BY orders_count
