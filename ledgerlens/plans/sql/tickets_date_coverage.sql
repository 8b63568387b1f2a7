SELECT min(created_dt_msk) AS first_order_date, max(created_dt_msk) AS last_order_date,
       CAST(max(created_dt_msk) - min(created_dt_msk) AS INTEGER) AS date_range_days,
       count(DISTINCT date_trunc('month', created_dt_msk)) AS months_count
FROM ticket_orders WHERE created_dt_msk IS NOT NULL
