SELECT 'ticket_orders' AS table_name, count(*) AS row_count FROM ticket_orders
UNION ALL SELECT 'shows', count(*) FROM shows
UNION ALL SELECT 'ticket_cities', count(*) FROM ticket_cities
UNION ALL SELECT 'ticket_regions', count(*) FROM ticket_regions
