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
seen AS (
  SELECT region, CASE WHEN days_exposition IS NULL
         THEN (SELECT max(first_day_exposition) FROM listings) - first_day_exposition ELSE days_exposition END AS days,
         days_exposition IS NOT NULL AS gone FROM pop WHERE days_exposition IS NULL OR days_exposition > 0
),
c AS (SELECT region, days, count(*) FILTER (gone) AS removed, count(*) AS n FROM seen GROUP BY region, days),
r AS (SELECT *, sum(n) OVER (PARTITION BY region ORDER BY days DESC) AS at_risk FROM c)
SELECT region, days, at_risk, removed,
       product(1 - removed / at_risk) OVER (PARTITION BY region ORDER BY days) AS still_listed
FROM r WHERE removed > 0
