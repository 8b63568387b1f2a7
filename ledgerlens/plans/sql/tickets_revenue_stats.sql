SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE revenue = 0) AS zero_revenue,
       count(*) FILTER (WHERE revenue < 0) AS negative_revenue,
       min(revenue) AS min_revenue,
       quantile_cont(CAST(revenue AS DOUBLE), 0.25) AS q1,
       quantile_cont(CAST(revenue AS DOUBLE), 0.5) AS median,
       avg(CAST(revenue AS DOUBLE)) AS avg_revenue,
       quantile_cont(CAST(revenue AS DOUBLE), 0.75) AS q3,
       max(revenue) AS max_revenue,
       stddev_samp(CAST(revenue AS DOUBLE)) AS stddev
FROM ticket_orders WHERE revenue IS NOT NULL
