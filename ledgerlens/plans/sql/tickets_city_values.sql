SELECT city_name AS cities, count(*) AS count FROM ticket_cities GROUP BY city_name ORDER BY city_name
