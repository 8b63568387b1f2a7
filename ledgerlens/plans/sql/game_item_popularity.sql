WITH p AS (SELECT * FROM game_purchases WHERE amount > 0),
t AS (SELECT count(*) AS n, count(DISTINCT seller_id) AS buyers FROM p),
i AS (SELECT item_code, count(*) AS item_sales_count, count(DISTINCT seller_id) AS item_unique_buyers
      FROM p GROUP BY item_code)
SELECT item_code, item_sales_count,
       CAST(round(CAST(100.0 * item_sales_count AS DECIMAL(38, 10)) / t.n, 2) AS DECIMAL(10, 2)) AS sales_percentage,
       item_unique_buyers,
       CAST(round(CAST(100.0 * item_unique_buyers AS DECIMAL(38, 10)) / nullif(t.buyers, 0), 2) AS DECIMAL(10, 2)) AS buyers_percentage
FROM i CROSS JOIN t ORDER BY item_unique_buyers DESC, item_sales_count DESC, item_code
