WITH lim AS (
  SELECT quantile_cont(total_area, 0.99) AS a, quantile_cont(rooms, 0.99) AS r,
         quantile_cont(coalesce(balcony, 0), 0.99) AS b FROM flats
),
pop AS (
  SELECT CASE WHEN s.city = 'Невоград' THEN 'core' ELSE 'towns' END AS region,
         f.rooms, l.last_price / f.total_area AS ppm
  FROM listings l JOIN flats f ON l.id = f.id JOIN settlements s ON f.city_id = s.city_id
  CROSS JOIN lim
  WHERE f.total_area > 0 AND f.total_area <= lim.a AND f.rooms <= lim.r
    AND coalesce(f.balcony, 0) <= lim.b
    AND year(l.first_day_exposition) BETWEEN 2015 AND 2018
    AND s.settlement_type = 'город'
    AND s.city IN ('Невоград', 'Борисоградск', 'Лесополь', 'Заозерск')
)
SELECT region, rooms, count(*) AS listings,
       CAST(round(CAST(avg(ppm) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_price_per_m2,
       CAST(round(CAST(quantile_cont(ppm, 0.5) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS median_price_per_m2
FROM pop
GROUP BY region, rooms
ORDER BY region = 'towns', rooms
