WITH d AS (SELECT DISTINCT * FROM game_purchases),
v AS (SELECT id, seller_id, CASE WHEN amount IS NULL OR isnan(amount) THEN 0 ELSE amount END AS amount FROM d),
s AS (
  SELECT id AS player_id, seller_id AS other, 1 AS bought, amount AS spent, 0 AS sold, 0 AS earned FROM v
  UNION ALL
  SELECT seller_id, id, 0, 0, 1, amount FROM v
)
SELECT player_id, sum(bought) AS purchases, sum(spent) AS spent, sum(sold) AS sales, sum(earned) AS earned,
       count(*) FILTER (WHERE player_id = other AND bought = 1) AS self_trades,
       count(DISTINCT other) FILTER (WHERE other <> player_id) AS partners
FROM s WHERE player_id IS NOT NULL GROUP BY player_id
