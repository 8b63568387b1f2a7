WITH d AS (
  SELECT CAST(dayofweek(created_dt_msk) AS INTEGER) AS day_number,
         count(*) AS orders_count, avg(CAST(revenue AS DOUBLE)) AS avg_revenue
  FROM ticket_orders WHERE created_dt_msk IS NOT NULL GROUP BY 1
)
SELECT day_number,
       ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'][day_number + 1] AS day_name,
       orders_count, avg_revenue,
       round(CAST(100 * orders_count AS DECIMAL(38, 10)) / sum(orders_count) OVER (), 2) AS percent_of_week
FROM d ORDER BY day_number
