WITH g AS (
  SELECT CAST(date_trunc('month', created_dt_msk) AS DATE) AS month, service_name,
         count(DISTINCT order_id) AS orders_count,
         CAST(sum(revenue) AS DECIMAL(38, 2)) AS total_revenue
  FROM ticket_orders
  WHERE revenue > 0 AND created_dt_msk IS NOT NULL
  GROUP BY 1, 2
)
SELECT month, service_name, orders_count, total_revenue,
       100.0 * CAST(total_revenue AS DOUBLE) / nullif(sum(CAST(total_revenue AS DOUBLE)) OVER (PARTITION BY month), 0) AS revenue_share_percent
FROM g
ORDER BY month, total_revenue DESC, service_name ASC NULLS LAST
