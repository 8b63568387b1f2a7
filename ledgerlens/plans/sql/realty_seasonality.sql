WITH lim AS (
  SELECT quantile_cont(total_area, 0.99) AS a, quantile_cont(rooms, 0.99) AS r,
         quantile_cont(coalesce(balcony, 0), 0.99) AS b FROM flats
),
pop AS (
  SELECT l.id, CASE WHEN s.city = 'Невоград' THEN 'core' ELSE 'towns' END AS region, s.city,
         l.first_day_exposition, l.days_exposition, l.last_price, f.total_area, f.rooms,
         coalesce(f.balcony, 0) AS balcony
  FROM listings l JOIN flats f ON l.id = f.id JOIN settlements s ON f.city_id = s.city_id
  CROSS JOIN lim
  WHERE f.total_area > 0 AND f.total_area <= lim.a AND f.rooms <= lim.r
    AND coalesce(f.balcony, 0) <= lim.b
    AND year(l.first_day_exposition) BETWEEN 2015 AND 2018
    AND s.settlement_type = 'город'
    AND s.city IN ('Невоград', 'Борисоградск', 'Лесополь', 'Заозерск')
),
pub AS (
  SELECT region, year(first_day_exposition) AS year, month(first_day_exposition) AS month,
         count(*) AS published, avg(last_price / total_area) AS ppm, avg(total_area) AS area,
         avg(rooms) AS rooms, avg(CASE WHEN days_exposition > 0 THEN days_exposition END) AS days
  FROM pop GROUP BY 1, 2, 3
),
rem AS (
  SELECT region, year(t) AS year, month(t) AS month, count(*) AS removed
  FROM (SELECT region, first_day_exposition + days_exposition * INTERVAL 1 DAY AS t
        FROM pop WHERE days_exposition > 0) x
  GROUP BY 1, 2, 3
)
SELECT coalesce(p.region, r.region) AS region, CAST(coalesce(p.year, r.year) AS INTEGER) AS year,
       CAST(coalesce(p.month, r.month) AS INTEGER) AS month,
       coalesce(p.published, 0) AS published, coalesce(r.removed, 0) AS removed,
       CASE WHEN coalesce(p.published, 0) = 0 THEN 0.0
            ELSE CAST(round(CAST(100.0 * coalesce(r.removed, 0) / p.published AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS removal_pct,
       CAST(round(CAST(p.ppm AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_price_per_m2,
       CAST(round(CAST(p.area AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_total_area,
       CAST(round(CAST(p.rooms AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_rooms,
       CAST(round(CAST(p.days AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_days_to_sell
FROM pub p FULL OUTER JOIN rem r ON p.region = r.region AND p.year = r.year AND p.month = r.month
WHERE coalesce(p.year, r.year) BETWEEN 2015 AND 2018
ORDER BY 1, 2, 3
