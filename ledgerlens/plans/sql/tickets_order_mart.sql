SELECT o.*, s.event_name_code, regexp_replace(lower(s.event_type_main), '^\s+|\s+$', '', 'g') AS event_type,
       c.city_name, r.region_name
FROM (SELECT DISTINCT * FROM ticket_orders) o LEFT JOIN shows s ON s.event_id = o.event_id
LEFT JOIN ticket_cities c ON c.city_id = s.city_id LEFT JOIN ticket_regions r ON r.region_id = c.region_id
WHERE NOT (coalesce(revenue > total, false) OR coalesce(tickets_count <= 0, false)
           OR coalesce(total = 0 AND tickets_count > 0, false) OR (revenue IS NULL AND total IS NOT NULL))
