WITH o AS (SELECT created_ts_msk, row_number() OVER () AS pos FROM ticket_orders),
t AS (
  SELECT created_ts_msk AS ts,
         max(created_ts_msk) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM o WHERE created_ts_msk IS NOT NULL
),
l AS (
  SELECT CAST(ceil(greatest(coalesce((epoch_us(prior) - epoch_us(ts)) / 1000000.0, 0.0), 0.0) / 86400.0) AS INTEGER) AS lag_days
  FROM t
),
g AS (SELECT lag_days, count(*) AS rows FROM l GROUP BY lag_days)
SELECT lag_days, rows, 100.0 * rows / sum(rows) OVER () AS pct,
       100.0 * sum(rows) OVER (ORDER BY lag_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(rows) OVER () AS cumulative_pct
FROM g ORDER BY lag_days
