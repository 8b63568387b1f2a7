SELECT CAST(date_trunc('month', created_dt_msk) AS DATE) AS month,
       count(*) AS orders_count, sum(revenue) AS total_revenue,
       avg(CAST(revenue AS DOUBLE)) AS avg_revenue, count(DISTINCT user_id) AS unique_users
FROM ticket_orders WHERE created_dt_msk IS NOT NULL AND revenue IS NOT NULL
GROUP BY 1 ORDER BY 1
