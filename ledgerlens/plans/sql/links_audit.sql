WITH links(source, target, k, found) AS (
  SELECT 'ticket_orders.event_id', 'shows.event_id', event_id::varchar, event_id IN (SELECT event_id FROM shows) FROM ticket_orders
  UNION ALL SELECT 'shows.city_id', 'ticket_cities.city_id', city_id::varchar, city_id IN (SELECT city_id FROM ticket_cities) FROM shows
  UNION ALL SELECT 'ticket_cities.region_id', 'ticket_regions.region_id', region_id::varchar, region_id IN (SELECT region_id FROM ticket_regions) FROM ticket_cities
  UNION ALL SELECT 'listings.id', 'flats.id', id::varchar, id IN (SELECT id FROM flats) FROM listings
  UNION ALL SELECT 'flats.id', 'listings.id', id::varchar, id IN (SELECT id FROM listings) FROM flats
  UNION ALL SELECT 'flats.city_id', 'settlements.city_id', city_id::varchar, city_id IN (SELECT city_id FROM settlements) FROM flats
  UNION ALL SELECT 'game_purchases.id', 'players.id', id::varchar, id IN (SELECT id FROM players) FROM game_purchases
  UNION ALL SELECT 'game_purchases.seller_id', 'players.id', seller_id::varchar, seller_id IN (SELECT id FROM players) FROM game_purchases
  UNION ALL SELECT 'outlets.id', 'outlet_prices.id', id, id IN (SELECT id FROM outlet_prices) FROM outlets
  UNION ALL SELECT 'outlet_prices.id', 'outlets.id', id, id IN (SELECT id FROM outlets) FROM outlet_prices
  UNION ALL SELECT 'outlet_hours.id', 'outlets.id', id, id IN (SELECT id FROM outlets) FROM outlet_hours
)
SELECT source, target, count(*) AS rows, count(*) FILTER (k IS NULL) AS null_rows,
       count(*) FILTER (k IS NOT NULL AND found IS NOT TRUE) AS lost_rows,
       count(DISTINCT k) FILTER (found IS NOT TRUE) AS lost_keys
FROM links GROUP BY source, target
