WITH o AS (SELECT *, row_number() OVER () AS _pos FROM outlets),
raw AS (
  SELECT o.id, o.name, o.category, o.address, o.district, o.hours, o.lat, o.lng,
         CASE WHEN NOT isnan(try_cast(o.rating AS DOUBLE)) THEN try_cast(o.rating AS DOUBLE) END AS rating,
         CASE WHEN try_cast(o.chain AS DOUBLE) IN (0, 1) THEN CAST(try_cast(o.chain AS DOUBLE) AS INTEGER) END AS chain,
         CASE WHEN try_cast(o.seats AS DOUBLE) = floor(try_cast(o.seats AS DOUBLE))
              THEN CAST(try_cast(o.seats AS DOUBLE) AS BIGINT) END AS seats,
         p.price, p.avg_bill, p.middle_avg_bill, p.middle_coffee_cup, o._pos
  FROM o LEFT JOIN outlet_prices p ON o.id = p.id
)
SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, name, category, address, district, hours, lat, lng, rating, chain, seats, price, avg_bill, middle_avg_bill, middle_coffee_cup FROM raw)) AS full_row_duplicates,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT name, address FROM raw)) AS name_address_duplicates
FROM raw
