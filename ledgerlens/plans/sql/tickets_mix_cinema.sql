WITH g AS (
  SELECT cinema_circuit, count(*) AS orders_count, sum(revenue) AS total_revenue
  FROM ticket_orders GROUP BY cinema_circuit
)
SELECT cinema_circuit, orders_count, total_revenue,
       CAST(((20000 * orders_count + sum(orders_count) OVER ()) // (2 * sum(orders_count) OVER ())) / 100.0 AS DECIMAL(38, 2)) AS percent_of_total
FROM g ORDER BY orders_count DESC, cinema_circuit ASC NULLS LAST
