WITH t AS (SELECT count(*) AS n, sum(amount) AS amt FROM game_purchases),
g AS (
  SELECT 'buyer' AS dimension, id AS key, count(*) AS purchases, sum(amount) AS amount
  FROM game_purchases GROUP BY id
  UNION ALL
  SELECT 'item' AS dimension, item_code AS key, count(*) AS purchases, sum(amount) AS amount
  FROM game_purchases GROUP BY item_code
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY purchases DESC, key) AS rank FROM g
)
SELECT dimension, CAST(rank AS INTEGER) AS rank, key, purchases,
       100.0 * purchases / t.n AS purchases_pct, amount,
       100.0 * amount / nullif(t.amt, 0) AS amount_pct,
       100.0 * sum(purchases) OVER (PARTITION BY dimension ORDER BY rank) / t.n AS cumulative_purchases_pct
FROM r CROSS JOIN t
WHERE rank <= 10
ORDER BY dimension, rank
