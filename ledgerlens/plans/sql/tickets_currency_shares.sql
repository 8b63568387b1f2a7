WITH g AS (
  SELECT currency_code, count(*) AS orders_count, sum(revenue) AS total_revenue
  FROM ticket_orders WHERE revenue > 0 GROUP BY currency_code
)
SELECT currency_code, orders_count,
       100.0 * orders_count / sum(orders_count) OVER () AS orders_percent,
       total_revenue,
       100.0 * CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER () AS DOUBLE) AS revenue_percent
FROM g ORDER BY orders_count DESC, currency_code ASC NULLS FIRST
