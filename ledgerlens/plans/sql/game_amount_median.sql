SELECT CAST(round(CAST(quantile_cont(amount, 0.5) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS median_amount
FROM game_purchases WHERE amount IS NOT NULL
