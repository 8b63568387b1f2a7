WITH o AS (SELECT *, row_number() OVER () AS _pos FROM outlets),
raw AS (
  SELECT o.id, o.name, o.category, o.address, o.district, o.hours, o.lat, o.lng,
         CASE WHEN NOT isnan(try_cast(o.rating AS DOUBLE)) THEN try_cast(o.rating AS DOUBLE) END AS rating,
         CASE WHEN try_cast(o.chain AS DOUBLE) IN (0, 1) THEN CAST(try_cast(o.chain AS DOUBLE) AS INTEGER) END AS chain,
         CASE WHEN try_cast(o.seats AS DOUBLE) = floor(try_cast(o.seats AS DOUBLE))
              THEN CAST(try_cast(o.seats AS DOUBLE) AS BIGINT) END AS seats,
         p.price, p.avg_bill, p.middle_avg_bill, p.middle_coffee_cup, o._pos
  FROM o LEFT JOIN outlet_prices p ON o.id = p.id
),
m AS (
  UNPIVOT (SELECT count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE name IS NULL) AS name, count(*) FILTER (WHERE category IS NULL) AS category, count(*) FILTER (WHERE address IS NULL) AS address, count(*) FILTER (WHERE district IS NULL) AS district, count(*) FILTER (WHERE hours IS NULL) AS hours, count(*) FILTER (WHERE lat IS NULL) AS lat, count(*) FILTER (WHERE lng IS NULL) AS lng, count(*) FILTER (WHERE rating IS NULL) AS rating, count(*) FILTER (WHERE chain IS NULL) AS chain, count(*) FILTER (WHERE seats IS NULL) AS seats, count(*) FILTER (WHERE price IS NULL) AS price, count(*) FILTER (WHERE avg_bill IS NULL) AS avg_bill, count(*) FILTER (WHERE middle_avg_bill IS NULL) AS middle_avg_bill, count(*) FILTER (WHERE middle_coffee_cup IS NULL) AS middle_coffee_cup,  count(*) AS _n FROM raw)
  ON id, name, category, address, district, hours, lat, lng, rating, chain, seats, price, avg_bill, middle_avg_bill, middle_coffee_cup INTO NAME column_name VALUE missing
)
SELECT column_name, missing, round_even(100.0 * missing / _n, 2) AS pct FROM m ORDER BY missing DESC
