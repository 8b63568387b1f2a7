SELECT count(*) AS total_players, count(*) FILTER (WHERE payer = 1) AS paying_players,
       CAST(round(CAST(100.0 * count(*) FILTER (WHERE payer = 1) AS DECIMAL(38, 10)) / count(*), 2) AS DECIMAL(10, 2)) AS paying_players_percentage
FROM players
