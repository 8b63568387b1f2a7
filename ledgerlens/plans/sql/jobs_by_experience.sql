SELECT experience, count(*) AS vacancies FROM vacancies GROUP BY experience ORDER BY vacancies DESC, experience ASC NULLS LAST
