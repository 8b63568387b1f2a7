WITH g AS (
  SELECT r.region_name, count(DISTINCT o.order_id) AS orders_count,
         CAST(sum(o.tickets_count) AS BIGINT) AS tickets_sold, sum(o.revenue) AS total_revenue
  FROM ticket_orders o
  JOIN shows s ON o.event_id = s.event_id
  JOIN ticket_cities c ON s.city_id = c.city_id
  JOIN ticket_regions r ON c.region_id = r.region_id
  WHERE o.revenue > 0 GROUP BY r.region_name
)
SELECT region_name, orders_count, tickets_sold, total_revenue,
       100.0 * CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER () AS DOUBLE) AS revenue_share_percent
FROM g ORDER BY total_revenue DESC, region_name ASC NULLS FIRST
