WITH g AS (SELECT device_type_canonical, count(*) AS orders_count FROM ticket_orders GROUP BY 1)
SELECT device_type_canonical, orders_count, 100.0 * orders_count / sum(orders_count) OVER () AS percent
FROM g ORDER BY orders_count DESC
