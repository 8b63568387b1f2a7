WITH g AS (
  SELECT c.city_name, count(DISTINCT o.order_id) AS orders_count
  FROM ticket_orders o JOIN shows s ON o.event_id = s.event_id
  JOIN ticket_cities c ON s.city_id = c.city_id GROUP BY c.city_name
)
SELECT city_name, orders_count, 100.0 * orders_count / sum(orders_count) OVER () AS percent
FROM g ORDER BY orders_count DESC, city_name LIMIT 10
