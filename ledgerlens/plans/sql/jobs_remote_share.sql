WITH g AS (
  SELECT area, experience, count(*) AS vacancies,
         count(*) FILTER (WHERE schedule = 'Удаленная работа') AS remote_vacancies
  FROM vacancies GROUP BY area, experience
)
SELECT area, experience, vacancies, remote_vacancies,
       100.0 * remote_vacancies / vacancies AS remote_pct
FROM g
ORDER BY sum(vacancies) OVER (PARTITION BY area) DESC, area ASC NULLS LAST, experience ASC NULLS LAST
