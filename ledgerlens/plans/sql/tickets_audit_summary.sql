WITH p AS (SELECT revenue FROM ticket_orders WHERE revenue > 0),
q AS (SELECT quantile_cont(CAST(revenue AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(revenue AS DOUBLE), 0.75) AS q3 FROM p),
o AS (SELECT count(*) FILTER (WHERE revenue > q3 + 3 * (q3 - q1)) AS n_out, count(*) AS n_paid
      FROM p CROSS JOIN q),
ops AS (SELECT service_name FROM ticket_orders GROUP BY 1 HAVING count(*) < 10),
types AS (SELECT s.event_type_main FROM ticket_orders t JOIN shows s ON t.event_id = s.event_id
          GROUP BY 1 HAVING count(DISTINCT t.order_id) < 50)
SELECT 'all_rows' AS metric, CAST((SELECT count(*) FROM ticket_orders) AS DOUBLE) AS value
UNION ALL SELECT 'revenue_outliers', CAST(n_out AS DOUBLE) FROM o
UNION ALL SELECT 'outlier_pct', 100.0 * n_out / n_paid FROM o
UNION ALL SELECT 'currencies', CAST(count(DISTINCT currency_code) AS DOUBLE) FROM ticket_orders
UNION ALL SELECT 'devices', CAST(count(DISTINCT device_type_canonical) AS DOUBLE) FROM ticket_orders
UNION ALL SELECT 'event_types', CAST(count(DISTINCT event_type_main) AS DOUBLE) FROM shows
UNION ALL SELECT 'cities_with_orders', CAST(count(DISTINCT c.city_id) AS DOUBLE)
  FROM ticket_orders t JOIN shows s ON t.event_id = s.event_id JOIN ticket_cities c ON s.city_id = c.city_id
UNION ALL SELECT 'rare_operators', CAST(count(*) AS DOUBLE) FROM ops
UNION ALL SELECT 'rare_event_types', CAST(count(*) AS DOUBLE) FROM types
