WITH u AS (
  SELECT user_id, count(DISTINCT order_id) AS n FROM ticket_orders WHERE revenue > 0 GROUP BY user_id
),
g AS (
  SELECT n AS user_orders_count, count(user_id) AS users_count, sum(n) AS total_orders FROM u GROUP BY n
)
SELECT user_orders_count, users_count, CAST(total_orders AS BIGINT) AS total_orders,
       100.0 * total_orders / sum(total_orders) OVER () AS orders_share_percent
FROM g ORDER BY user_orders_count LIMIT 20
