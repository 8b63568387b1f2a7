SELECT s.event_name_code, s.event_type_main, count(DISTINCT o.order_id) AS orders_count,
       CAST(sum(o.tickets_count) AS BIGINT) AS tickets_sold, sum(o.revenue) AS total_revenue,
       avg(CAST(o.revenue AS DOUBLE)) AS avg_revenue_per_order,
       min(o.created_dt_msk) AS first_order_date, max(o.created_dt_msk) AS last_order_date
FROM ticket_orders o JOIN shows s ON o.event_id = s.event_id
WHERE o.revenue > 0 GROUP BY s.event_name_code, s.event_type_main
ORDER BY total_revenue DESC, s.event_name_code, s.event_type_main LIMIT 10
