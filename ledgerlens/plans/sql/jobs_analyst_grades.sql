WITH a AS (
  SELECT * FROM vacancies
  WHERE name LIKE '%Аналитик данных%' OR name LIKE '%аналитик данных%'
     OR name LIKE '%Системный аналитик%' OR name LIKE '%системный аналитик%'
)
SELECT experience, count(*) AS vacancies,
       round(CAST(100 * count(*) AS DECIMAL(38, 10)) / (SELECT count(*) FROM a), 2) AS pct
FROM a GROUP BY experience ORDER BY pct DESC, experience ASC NULLS LAST
