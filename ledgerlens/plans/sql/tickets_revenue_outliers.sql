WITH p AS (SELECT * FROM ticket_orders WHERE revenue > 0),
q AS (
  SELECT quantile_cont(CAST(revenue AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(revenue AS DOUBLE), 0.75) AS q3
  FROM p
)
SELECT count(*) AS total_orders, avg(CAST(revenue AS DOUBLE)) AS avg_revenue,
       quantile_cont(CAST(revenue AS DOUBLE), 0.5) AS median_revenue,
       min(revenue) AS min_revenue, max(revenue) AS max_revenue,
       count(*) FILTER (WHERE revenue > q.q3 + 3 * (q.q3 - q.q1)) AS outliers_count,
       100.0 * count(*) FILTER (WHERE revenue > q.q3 + 3 * (q.q3 - q.q1)) / count(*) AS outliers_pct
FROM p CROSS JOIN q
