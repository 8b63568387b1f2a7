SELECT employment, count(*) AS vacancies FROM vacancies GROUP BY employment ORDER BY vacancies DESC, employment ASC NULLS LAST
