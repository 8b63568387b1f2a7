WITH g AS (
  SELECT device_type_canonical, count(DISTINCT order_id) AS orders_count,
         CAST(sum(tickets_count) AS BIGINT) AS tickets_sold, sum(revenue) AS total_revenue,
         avg(CAST(revenue AS DOUBLE)) AS avg_revenue_per_order
  FROM ticket_orders WHERE revenue > 0 GROUP BY device_type_canonical
)
SELECT device_type_canonical, orders_count, tickets_sold, total_revenue, avg_revenue_per_order,
       100.0 * CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER () AS DOUBLE) AS revenue_share_percent,
       100.0 * tickets_sold / nullif(sum(tickets_sold) OVER (), 0) AS tickets_share_percent
FROM g ORDER BY total_revenue DESC
