WITH b AS (SELECT id, count(*) AS n, sum(amount) AS amount FROM game_purchases GROUP BY id),
j AS (SELECT p.race_id, p.payer, b.n, b.amount FROM players p LEFT JOIN b ON p.id = b.id),
g AS (
  SELECT race_id AS character_race, count(*) AS total_players,
         count(*) FILTER (WHERE n IS NOT NULL) AS buyers,
         count(*) FILTER (WHERE n IS NOT NULL AND payer = 1) AS paying_buyers,
         coalesce(sum(n), 0) AS purchases, sum(amount) AS total_amount
  FROM j GROUP BY race_id
)
SELECT character_race, total_players, buyers, 100.0 * buyers / total_players AS buyers_pct,
       paying_buyers, CAST(purchases AS BIGINT) AS purchases,
       CAST(purchases AS DOUBLE) / nullif(buyers, 0) AS purchases_per_buyer, total_amount
FROM g
ORDER BY purchases_per_buyer DESC NULLS LAST, character_race ASC NULLS LAST
