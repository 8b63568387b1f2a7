SELECT experience, count(*) AS vacancies,
       count(salary_from) AS with_salary_from,
       CAST(round(CAST(avg(salary_from) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_salary_from,
       CAST(round(CAST(quantile_cont(salary_from, 0.5) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS median_salary_from,
       count(salary_to) AS with_salary_to,
       CAST(round(CAST(avg(salary_to) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_salary_to,
       CAST(round(CAST(quantile_cont(salary_to, 0.5) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS median_salary_to
FROM vacancies
GROUP BY experience
ORDER BY vacancies DESC, experience ASC NULLS LAST
