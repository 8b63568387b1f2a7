SELECT count(*) AS analyst_vacancies FROM vacancies
WHERE name LIKE '%Аналитик данных%' OR name LIKE '%аналитик данных%'
   OR name LIKE '%Системный аналитик%' OR name LIKE '%системный аналитик%'
