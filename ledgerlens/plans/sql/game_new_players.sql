WITH d AS (
  SELECT DISTINCT id, CAST(purchased_at AS DATE) AS day FROM game_purchases WHERE purchased_at IS NOT NULL
),
e AS (
  SELECT DISTINCT p.id
  FROM players p JOIN d ON p.id = d.id
  WHERE d.day >= p.registered_dt AND d.day < p.registered_dt + INTERVAL 30 DAY
),
f AS (
  SELECT CAST(date_trunc('month', p.registered_dt) AS DATE) AS registration_month,
         e.id IS NOT NULL AS early
  FROM players p LEFT JOIN e ON p.id = e.id
)
SELECT registration_month, count(*) AS players, count(*) FILTER (WHERE early) AS early_buyers,
       100.0 * count(*) FILTER (WHERE early) / count(*) AS early_buyer_pct
FROM f GROUP BY registration_month ORDER BY registration_month
