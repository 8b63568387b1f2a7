SELECT 'ticket_orders' AS table_name,
       count(*) FILTER (WHERE order_id IS NULL) AS null_pk,
       count(*) FILTER (WHERE event_id IS NULL) AS null_fk,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user,
       count(*) FILTER (WHERE revenue IS NULL) AS null_revenue,
       count(*) FILTER (WHERE total IS NULL) AS null_total,
       count(*) FILTER (WHERE tickets_count IS NULL) AS null_tickets
FROM ticket_orders
