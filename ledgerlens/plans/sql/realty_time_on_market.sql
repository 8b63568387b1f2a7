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
b AS (
  SELECT *, last_price / total_area AS ppm,
         CASE WHEN days_exposition IS NULL OR days_exposition = 0 THEN 'non category'
              WHEN days_exposition BETWEEN 1 AND 30 THEN 'до месяца'
              WHEN days_exposition BETWEEN 31 AND 90 THEN 'до трех месяцев'
              WHEN days_exposition BETWEEN 91 AND 180 THEN 'до полугода'
              WHEN days_exposition > 180 THEN 'более полугода' END AS band
  FROM pop
),
g AS (
  SELECT region, band, count(*) AS listings, avg(ppm) AS ap, quantile_cont(ppm, 0.5) AS mp,
         avg(total_area) AS aa, quantile_cont(total_area, 0.5) AS ma, avg(rooms) AS ar
  FROM b GROUP BY region, band
)
SELECT region, band, listings,
       CAST(round(CAST(100.0 * listings / sum(listings) OVER (PARTITION BY region) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS share_in_region,
       CAST(round(CAST(ap AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_price_per_m2,
       CAST(round(CAST(mp AS DECIMAL(38, 10)), 2) AS DOUBLE) AS median_price_per_m2,
       CAST(round(CAST(aa AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_total_area,
       CAST(round(CAST(ma AS DECIMAL(38, 10)), 2) AS DOUBLE) AS median_total_area,
       CAST(round(CAST(ar AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_rooms
FROM g
ORDER BY region = 'towns',
         CASE band WHEN 'non category' THEN 0 WHEN 'до месяца' THEN 1 WHEN 'до трех месяцев' THEN 2
                   WHEN 'до полугода' THEN 3 WHEN 'более полугода' THEN 4 ELSE 5 END
