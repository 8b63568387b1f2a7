SELECT CAST(round(CAST(avg(salary_from) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_salary_from,
       min(salary_from) AS min_salary_from, max(salary_from) AS max_salary_from,
       CAST(round(CAST(avg(salary_to) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_salary_to,
       min(salary_to) AS min_salary_to, max(salary_to) AS max_salary_to
FROM vacancies
