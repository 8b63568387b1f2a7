SELECT area, count(*) AS vacancies FROM vacancies GROUP BY area ORDER BY vacancies DESC, area ASC NULLS LAST
