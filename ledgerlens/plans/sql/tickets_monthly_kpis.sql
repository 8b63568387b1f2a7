WITH m AS (
  SELECT CAST(date_trunc('month', created_dt_msk) AS DATE) AS month,
         count(DISTINCT order_id) AS orders_count, count(DISTINCT user_id) AS unique_users,
         CAST(sum(tickets_count) AS BIGINT) AS tickets_sold, sum(revenue) AS total_revenue,
         avg(CAST(revenue AS DOUBLE)) AS avg_revenue_per_order
  FROM ticket_orders WHERE revenue > 0 AND created_dt_msk IS NOT NULL GROUP BY 1
)
SELECT month, orders_count, unique_users, tickets_sold, total_revenue, avg_revenue_per_order,
       CAST(total_revenue AS DOUBLE) / nullif(tickets_sold, 0) AS avg_revenue_per_ticket,
       sum(total_revenue) OVER (ORDER BY month) AS cumulative_revenue
FROM m ORDER BY month
