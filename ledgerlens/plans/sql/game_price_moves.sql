WITH p AS (SELECT DISTINCT * FROM game_purchases WHERE amount > 0 AND NOT isnan(amount)),
m AS (SELECT item_code, purchased_at, avg(amount) AS mean FROM p GROUP BY item_code, purchased_at),
e AS (SELECT item_code, purchased_at, lag(purchased_at) OVER w AS previous_at, lag(mean) OVER w AS previous_amount
      FROM m WINDOW w AS (PARTITION BY item_code ORDER BY purchased_at))
SELECT transaction_id, p.item_code, p.purchased_at, amount, previous_at, previous_amount,
       100 * (amount / previous_amount - 1) AS change_pct
FROM p JOIN e ON p.item_code IS NOT DISTINCT FROM e.item_code AND p.purchased_at IS NOT DISTINCT FROM e.purchased_at
