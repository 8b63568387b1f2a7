SELECT count(*) FILTER (WHERE revenue > total) AS revenue_gt_total,
       count(*) FILTER (WHERE tickets_count <= 0) AS invalid_tickets,
       count(*) FILTER (WHERE total = 0 AND tickets_count > 0) AS free_orders_with_tickets,
       count(*) FILTER (WHERE revenue IS NULL AND total IS NOT NULL) AS null_revenue_but_total_exists
FROM ticket_orders
