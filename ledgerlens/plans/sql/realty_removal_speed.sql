WITH lim AS (
  SELECT quantile_cont(total_area, 0.99) AS a, quantile_cont(rooms, 0.99) AS r,
         quantile_cont(coalesce(balcony, 0), 0.99) AS b FROM flats
),
pop AS (
  SELECT CASE WHEN s.city = 'Невоград' THEN 'core' ELSE 'towns' END AS region,
         CAST(year(l.first_day_exposition) AS INTEGER) AS year, l.days_exposition AS d
  FROM listings l JOIN flats f ON l.id = f.id JOIN settlements s ON f.city_id = s.city_id
  CROSS JOIN lim
  WHERE f.total_area > 0 AND f.total_area <= lim.a AND f.rooms <= lim.r
    AND coalesce(f.balcony, 0) <= lim.b
    AND year(l.first_day_exposition) BETWEEN 2015 AND 2018
    AND s.settlement_type = 'город'
    AND s.city IN ('Невоград', 'Борисоградск', 'Лесополь', 'Заозерск')
),
g AS (
  SELECT region, year, count(*) AS listings, count(*) FILTER (WHERE d > 0) AS sold,
         count(*) FILTER (WHERE d > 0 AND d <= 30) AS w30,
         count(*) FILTER (WHERE d > 0 AND d <= 90) AS w90,
         count(*) FILTER (WHERE d > 0 AND d <= 180) AS w180
  FROM pop GROUP BY region, year
)
SELECT region, year, listings, sold,
       CAST(round(CAST(100.0 * w30 / nullif(sold, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS within_30_days_pct,
       CAST(round(CAST(100.0 * w90 / nullif(sold, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS within_90_days_pct,
       CAST(round(CAST(100.0 * w180 / nullif(sold, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS within_180_days_pct
FROM g
ORDER BY region = 'towns', year
