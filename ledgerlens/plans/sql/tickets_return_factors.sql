WITH line AS (SELECT DISTINCT * FROM ticket_orders WHERE revenue > 0 AND user_id IS NOT NULL),
firsts AS (
  SELECT * FROM line QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_ts_msk NULLS LAST,
    order_id NULLS LAST, event_id NULLS LAST, device_type_canonical NULLS LAST) = 1
),
users AS (
  SELECT user_id, count(DISTINCT order_id) AS orders, sum(tickets_count) AS tickets, sum(revenue) AS revenue,
         min(created_dt_msk) AS first_day, max(created_dt_msk) AS last_day
  FROM line GROUP BY user_id
),
profiles AS (
  SELECT u.*, f.device_type_canonical AS first_device, s.event_type_main AS first_event_type,
         r.region_name AS first_region, u.orders >= 2 AS returned
  FROM users u JOIN firsts f ON f.user_id = u.user_id LEFT JOIN shows s ON s.event_id = f.event_id
  LEFT JOIN ticket_cities c ON c.city_id = s.city_id LEFT JOIN ticket_regions r ON r.region_id = c.region_id
),
f AS (
  SELECT 'device' AS factor, first_device AS value, returned FROM profiles
  UNION ALL SELECT 'event_type', first_event_type, returned FROM profiles
  UNION ALL SELECT 'region', first_region, returned FROM profiles
)
SELECT factor, value, count(*) AS users, count(*) FILTER (WHERE returned) AS returned_users,
       100.0 * count(*) FILTER (WHERE returned) / count(*) AS return_pct
FROM f GROUP BY factor, value
