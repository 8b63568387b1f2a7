WITH b AS (
  SELECT *, CASE WHEN revenue < 500 THEN 0 WHEN revenue < 1000 THEN 1 WHEN revenue < 2000 THEN 2
                 WHEN revenue < 5000 THEN 3 WHEN revenue < 10000 THEN 4 ELSE 5 END AS band
  FROM ticket_orders WHERE revenue > 0
)
SELECT ['до 500', '500-1000', '1000-2000', '2000-5000', '5000-10000', 'более 10000'][band + 1] AS revenue_bucket,
       count(DISTINCT order_id) AS orders_count, sum(revenue) AS total_revenue,
       avg(CAST(revenue AS DOUBLE)) AS avg_revenue, count(DISTINCT user_id) AS unique_users
FROM b GROUP BY band ORDER BY band
