SELECT 'ticket_orders.order_id' AS pk_name, count(*) - count(DISTINCT order_id) AS duplicates FROM ticket_orders
UNION ALL SELECT 'shows.event_id', count(*) - count(DISTINCT event_id) FROM shows
UNION ALL SELECT 'ticket_cities.city_id', count(*) - count(DISTINCT city_id) FROM ticket_cities
UNION ALL SELECT 'ticket_regions.region_id', count(*) - count(DISTINCT region_id) FROM ticket_regions
