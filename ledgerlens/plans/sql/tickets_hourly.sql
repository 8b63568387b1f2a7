SELECT CAST(hour(created_ts_msk) AS INTEGER) AS hour, count(DISTINCT order_id) AS orders_count,
       sum(revenue) AS total_revenue, avg(CAST(revenue AS DOUBLE)) AS avg_revenue,
       CAST(sum(tickets_count) AS BIGINT) AS tickets_sold
FROM ticket_orders WHERE revenue > 0 AND created_ts_msk IS NOT NULL GROUP BY 1 ORDER BY 1
