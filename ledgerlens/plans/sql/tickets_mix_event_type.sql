WITH g AS (
  SELECT s.event_type_main, count(DISTINCT o.order_id) AS orders_count, sum(o.revenue) AS total_revenue
  FROM ticket_orders o JOIN shows s ON o.event_id = s.event_id
  GROUP BY s.event_type_main
)
SELECT event_type_main, orders_count, total_revenue,
       CAST(((20000 * orders_count + sum(orders_count) OVER ()) // (2 * sum(orders_count) OVER ())) / 100.0 AS DECIMAL(38, 2)) AS percent_of_total
FROM g ORDER BY orders_count DESC, event_type_main ASC NULLS LAST
