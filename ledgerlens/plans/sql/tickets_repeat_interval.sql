WITH d AS (
  SELECT DISTINCT user_id, created_dt_msk AS day
  FROM ticket_orders
  WHERE revenue > 0 AND user_id IS NOT NULL AND created_dt_msk IS NOT NULL
),
gaps AS (
  SELECT CAST(day - lag(day) OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS interval_days FROM d
),
g AS (SELECT interval_days, count(*) AS intervals FROM gaps WHERE interval_days IS NOT NULL GROUP BY interval_days)
SELECT interval_days, intervals, 100.0 * intervals / sum(intervals) OVER () AS pct,
       100.0 * sum(intervals) OVER (ORDER BY interval_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(intervals) OVER () AS cumulative_pct
FROM g ORDER BY interval_days
