SELECT 'event_types' AS category, count(DISTINCT event_type_main) AS unique_values FROM shows
UNION ALL SELECT 'devices', count(DISTINCT device_type_canonical) FROM ticket_orders
UNION ALL SELECT 'currencies', count(DISTINCT currency_code) FROM ticket_orders
UNION ALL SELECT 'cities', count(DISTINCT city_name) FROM ticket_cities
UNION ALL SELECT 'regions', count(DISTINCT region_name) FROM ticket_regions
UNION ALL SELECT 'venues', count(DISTINCT venue_id) FROM shows
UNION ALL SELECT 'operators', count(DISTINCT service_name) FROM ticket_orders
