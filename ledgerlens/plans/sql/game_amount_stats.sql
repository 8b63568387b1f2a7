SELECT count(*) AS total_purchases, count(*) AS purchases_with_amount, sum(amount) AS total_amount,
       min(amount) AS min_amount, max(amount) AS max_amount,
       CAST(round(CAST(avg(amount) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_amount,
       CAST(round(CAST(stddev_samp(amount) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS stddev_amount
FROM game_purchases WHERE amount IS NOT NULL
