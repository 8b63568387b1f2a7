SELECT employer, count(*) AS vacancies FROM vacancies GROUP BY employer ORDER BY vacancies DESC, employer ASC NULLS LAST
