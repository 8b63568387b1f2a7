SELECT age_limit AS age_limits, count(*) AS count
FROM ticket_orders WHERE age_limit IS NOT NULL GROUP BY age_limit ORDER BY age_limit
