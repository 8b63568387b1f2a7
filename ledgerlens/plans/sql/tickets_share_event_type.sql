WITH g AS (
  SELECT s.event_type_main, count(DISTINCT o.order_id) AS orders_count
  FROM ticket_orders o JOIN shows s ON o.event_id = s.event_id GROUP BY s.event_type_main
)
SELECT event_type_main, orders_count, 100.0 * orders_count / sum(orders_count) OVER () AS percent
FROM g ORDER BY orders_count DESC
