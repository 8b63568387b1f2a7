WITH g AS (
  SELECT s.event_type_main, count(DISTINCT o.order_id) AS orders_count,
         CAST(sum(o.tickets_count) AS BIGINT) AS tickets_sold, sum(o.revenue) AS total_revenue,
         avg(CAST(o.revenue AS DOUBLE)) AS avg_revenue_per_order
  FROM ticket_orders o JOIN shows s ON o.event_id = s.event_id
  WHERE o.revenue > 0 GROUP BY s.event_type_main
)
SELECT event_type_main, orders_count, tickets_sold, total_revenue, avg_revenue_per_order,
       100.0 * CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER () AS DOUBLE) AS revenue_share_percent,
       100.0 * tickets_sold / nullif(sum(tickets_sold) OVER (), 0) AS tickets_share_percent
FROM g ORDER BY total_revenue DESC, event_type_main ASC NULLS FIRST
