SELECT employer, employment, schedule, count(*) AS vacancies,
       CAST(round(CAST(avg(salary_from) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_salary_from,
       CAST(round(CAST(avg(salary_to) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_salary_to
FROM vacancies
WHERE name LIKE '%Аналитик данных%' OR name LIKE '%аналитик данных%'
   OR name LIKE '%Системный аналитик%' OR name LIKE '%системный аналитик%'
GROUP BY employer, employment, schedule ORDER BY vacancies DESC, employer ASC NULLS LAST, employment ASC NULLS LAST, schedule ASC NULLS LAST
