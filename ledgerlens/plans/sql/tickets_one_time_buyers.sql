WITH p AS (
  SELECT * FROM ticket_orders WHERE revenue > 0 AND user_id IS NOT NULL AND created_ts_msk IS NOT NULL
),
f AS (
  SELECT user_id, order_id, event_id, revenue, created_ts_msk AS first_ts, created_ts_msk + INTERVAL 720 HOUR AS due_ts
  FROM p
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_ts_msk, order_id NULLS LAST, event_id NULLS LAST, revenue) = 1
)
SELECT * FROM f
WHERE due_ts <= (SELECT max(created_ts_msk) FROM p)
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = f.user_id AND p.created_ts_msk <= f.due_ts
                  AND p.order_id IS NOT NULL AND p.order_id IS DISTINCT FROM f.order_id)
