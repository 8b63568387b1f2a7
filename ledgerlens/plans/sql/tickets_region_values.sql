SELECT region_name AS regions, count(*) AS count FROM ticket_regions GROUP BY region_name ORDER BY region_name
