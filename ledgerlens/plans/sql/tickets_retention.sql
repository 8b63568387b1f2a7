WITH a AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', created_dt_msk) AS DATE) AS m
  FROM ticket_orders
  WHERE revenue > 0 AND user_id IS NOT NULL AND created_dt_msk IS NOT NULL
),
f AS (SELECT user_id, min(m) AS cohort FROM a GROUP BY user_id),
g AS (
  SELECT f.cohort, CAST(datediff('month', f.cohort, a.m) AS INTEGER) AS month_offset,
         count(*) AS users
  FROM a JOIN f ON a.user_id = f.user_id
  GROUP BY f.cohort, datediff('month', f.cohort, a.m)
),
s AS (
  SELECT *, max(CASE WHEN month_offset = 0 THEN users END) OVER (PARTITION BY cohort) AS cohort_size
  FROM g
)
SELECT cohort AS cohort_month, month_offset, users, cohort_size,
       100.0 * users / cohort_size AS retention_pct
FROM s ORDER BY cohort_month, month_offset
