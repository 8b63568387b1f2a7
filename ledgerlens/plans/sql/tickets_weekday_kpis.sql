SELECT CAST(dayofweek(created_dt_msk) AS INTEGER) AS day_number,
       ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'][dayofweek(created_dt_msk) + 1] AS day_name,
       count(DISTINCT order_id) AS orders_count, sum(revenue) AS total_revenue,
       avg(CAST(revenue AS DOUBLE)) AS avg_revenue_per_order,
       CAST(sum(tickets_count) AS BIGINT) AS tickets_sold, avg(tickets_count) AS avg_tickets_per_order
FROM ticket_orders WHERE revenue > 0 AND created_dt_msk IS NOT NULL
GROUP BY 1, 2 ORDER BY 1
