WITH a AS (SELECT count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS users FROM ticket_orders),
p AS (SELECT sum(revenue) AS revenue, sum(tickets_count) AS tickets, avg(CAST(revenue AS DOUBLE)) AS avg_revenue,
             avg(tickets_count) AS avg_tickets, max(revenue) AS max_revenue, min(revenue) AS min_revenue
      FROM ticket_orders WHERE revenue > 0)
SELECT 'orders' AS metric, CAST(orders AS DOUBLE) AS value FROM a
UNION ALL SELECT 'users', CAST(users AS DOUBLE) FROM a
UNION ALL SELECT 'revenue', CAST(revenue AS DOUBLE) FROM p
UNION ALL SELECT 'tickets', CAST(tickets AS DOUBLE) FROM p
UNION ALL SELECT 'avg_revenue', avg_revenue FROM p
UNION ALL SELECT 'avg_tickets', avg_tickets FROM p
UNION ALL SELECT 'max_revenue', CAST(max_revenue AS DOUBLE) FROM p
UNION ALL SELECT 'min_revenue', CAST(min_revenue AS DOUBLE) FROM p
