WITH u AS (SELECT DISTINCT * FROM ticket_orders WHERE created_ts_msk IS NOT NULL),
p AS (
  SELECT u.created_ts_msk, u.tickets_count, u.revenue, r.region_name
  FROM u JOIN shows s ON u.event_id = s.event_id
         JOIN ticket_cities c ON s.city_id = c.city_id
         JOIN ticket_regions r ON c.region_id = r.region_id
  WHERE u.revenue > 0
)
SELECT region_name, CAST(created_ts_msk AS DATE) AS day, count(*) AS order_rows,
       CAST(sum(tickets_count) AS BIGINT) AS tickets_sold,
       CAST(sum(revenue) AS DECIMAL(38, 2)) AS total_revenue
FROM p GROUP BY region_name, CAST(created_ts_msk AS DATE)
ORDER BY day, region_name
