WITH g AS (
  SELECT r.region_name, count(DISTINCT o.order_id) AS orders_count, sum(o.revenue) AS total_revenue
  FROM ticket_orders o
  JOIN shows s ON o.event_id = s.event_id
  JOIN ticket_cities c ON s.city_id = c.city_id
  JOIN ticket_regions r ON c.region_id = r.region_id
  GROUP BY r.region_name
)
SELECT region_name, orders_count, total_revenue,
       CAST(((20000 * orders_count + sum(orders_count) OVER ()) // (2 * sum(orders_count) OVER ())) / 100.0 AS DECIMAL(38, 2)) AS percent_of_total
FROM g ORDER BY orders_count DESC, region_name ASC NULLS LAST
