WITH k AS (
  SELECT count(DISTINCT order_id) AS total_orders, count(DISTINCT user_id) AS total_users,
         sum(tickets_count) AS total_tickets_sold, sum(revenue) AS total_revenue,
         avg(CAST(revenue AS DOUBLE)) AS avg_revenue_per_order
  FROM ticket_orders WHERE revenue > 0
)
SELECT total_orders, total_users, CAST(total_tickets_sold AS BIGINT) AS total_tickets_sold, total_revenue,
       avg_revenue_per_order,
       CAST(total_revenue AS DOUBLE) / nullif(total_tickets_sold, 0) AS avg_revenue_per_ticket,
       CAST(trunc(total_orders / nullif(total_users, 0)) AS BIGINT) AS orders_per_user,
       CAST(trunc(total_tickets_sold / nullif(total_orders, 0)) AS BIGINT) AS avg_tickets_per_order
FROM k
