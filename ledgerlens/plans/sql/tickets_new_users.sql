WITH f AS (
  SELECT user_id, min(created_dt_msk) AS first FROM ticket_orders
  WHERE revenue > 0 AND user_id IS NOT NULL GROUP BY user_id
)
SELECT CAST(date_trunc('month', first) AS DATE) AS month, count(*) AS new_users
FROM f GROUP BY 1 ORDER BY 1 NULLS LAST
