WITH c AS (SELECT item_code, count(*) AS purchases FROM game_purchases GROUP BY item_code),
t AS (SELECT * FROM c ORDER BY purchases DESC, item_code LIMIT 5)
SELECT t.item_code, t.purchases, count(p.amount) AS with_amount, min(p.amount) AS min_amount,
       quantile_cont(p.amount, 0.25) AS q1, quantile_cont(p.amount, 0.5) AS median,
       quantile_cont(p.amount, 0.75) AS q3, max(p.amount) AS max_amount,
       quantile_cont(p.amount, 0.75) - quantile_cont(p.amount, 0.25) AS iqr
FROM t JOIN game_purchases p ON p.item_code = t.item_code
GROUP BY t.item_code, t.purchases
ORDER BY t.purchases DESC, t.item_code
