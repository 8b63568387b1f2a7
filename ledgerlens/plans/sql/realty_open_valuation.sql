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
v AS (SELECT id, city, rooms, days_exposition AS d, last_price / total_area AS p FROM pop),
m AS (SELECT city, rooms, count(*) AS n, quantile_cont(p, 0.5) AS m FROM v WHERE d > 0 AND p IS NOT NULL GROUP BY city, rooms)
SELECT v.id, v.city, v.rooms, p AS price_per_m2, coalesce(n, 0) AS comparables, m AS median_price_per_m2,
       p / nullif(m, 0) AS price_ratio
FROM v LEFT JOIN m ON v.city = m.city AND v.rooms = m.rooms WHERE d IS NULL
