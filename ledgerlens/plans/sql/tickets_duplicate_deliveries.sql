WITH lines AS (
  SELECT order_id, user_id, created_dt_msk, created_ts_msk, event_id, cinema_circuit, age_limit,
         currency_code, device_type_canonical, revenue, service_name, tickets_count, total,
         count(*) AS copies
  FROM ticket_orders
  GROUP BY ALL
),
g AS (
  SELECT created_dt_msk AS order_date, service_name, sum(copies) AS rows,
         count(*) AS distinct_rows, max(copies) AS max_copies
  FROM lines GROUP BY created_dt_msk, service_name
)
SELECT order_date, service_name, CAST(rows AS BIGINT) AS rows, distinct_rows,
       CAST(rows - distinct_rows AS BIGINT) AS surplus_copies,
       100.0 * (rows - distinct_rows) / rows AS surplus_pct, max_copies
FROM g
WHERE rows - distinct_rows > 0
ORDER BY surplus_copies DESC, order_date ASC NULLS LAST, service_name ASC NULLS LAST
