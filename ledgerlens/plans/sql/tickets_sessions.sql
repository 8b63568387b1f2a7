WITH p AS (
  SELECT DISTINCT * FROM ticket_orders
  WHERE revenue > 0 AND user_id IS NOT NULL AND created_ts_msk IS NOT NULL
),
m AS (
  SELECT *, coalesce(created_ts_msk >= lag(created_ts_msk) OVER (PARTITION BY user_id ORDER BY created_ts_msk)
                     + INTERVAL 30 MINUTE, true) AS opens
  FROM p
),
s AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY created_ts_msk RANGE UNBOUNDED PRECEDING) AS session FROM m
)
SELECT user_id, min(created_ts_msk) AS first_ts, max(created_ts_msk) AS last_ts, count(DISTINCT order_id) AS orders,
       CAST(sum(tickets_count) AS BIGINT) AS tickets, CAST(sum(revenue) AS DECIMAL(38, 2)) AS revenue
FROM s GROUP BY user_id, session
