SELECT schedule, count(*) AS vacancies FROM vacancies GROUP BY schedule ORDER BY vacancies DESC, schedule ASC NULLS LAST
