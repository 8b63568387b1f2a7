SELECT race_id AS character_race, count(*) FILTER (WHERE payer = 1) AS paying_players,
       count(*) AS total_players,
       CAST(round(CAST(100.0 * count(*) FILTER (WHERE payer = 1) AS DECIMAL(38, 10)) / count(*), 2) AS DECIMAL(10, 2)) AS paying_players_percentage
FROM players GROUP BY race_id ORDER BY paying_players_percentage DESC
