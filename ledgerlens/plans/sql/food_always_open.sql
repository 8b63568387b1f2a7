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
normed AS (
  SELECT id, trim(regexp_replace(lower(name), '[\p{Z}\t-\r\x1c-\x1f\x85]+', ' ', 'g')) AS name, trim(regexp_replace(lower(category), '[\p{Z}\t-\r\x1c-\x1f\x85]+', ' ', 'g')) AS category, trim(regexp_replace(lower(address), '[\p{Z}\t-\r\x1c-\x1f\x85]+', ' ', 'g')) AS address,
         trim(regexp_replace(lower(district), '[\p{Z}\t-\r\x1c-\x1f\x85]+', ' ', 'g')) AS district, hours, lat, lng, rating, chain, seats, price, avg_bill,
         middle_avg_bill, middle_coffee_cup, _pos
  FROM raw
),
clean AS (
  SELECT * EXCLUDE (_rn), coalesce(contains(lower(hours), 'ежедневно, круглосуточно'), false) AS is_24_7
  FROM (SELECT *, row_number() OVER (PARTITION BY name, address ORDER BY _pos) AS _rn FROM normed)
  WHERE _rn = 1
),
billed AS (
  SELECT *, CASE WHEN coalesce(contains(lower(district), 'центральный'), false) THEN 'central' ELSE 'other' END AS location
  FROM clean WHERE middle_avg_bill IS NOT NULL
)
SELECT count(*) FILTER (WHERE is_24_7) AS always_open,
       round_even(100.0 * count(*) FILTER (WHERE is_24_7) / count(*), 2) AS pct
FROM clean
