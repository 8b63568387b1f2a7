SELECT order_id, user_id, event_id, revenue, tickets_count, created_dt_msk
FROM ticket_orders WHERE revenue IS NOT NULL
ORDER BY revenue DESC LIMIT 10
