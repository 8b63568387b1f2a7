SELECT key_skills_1 AS skill, count(*) AS mentions FROM vacancies GROUP BY key_skills_1 ORDER BY mentions DESC, skill ASC NULLS LAST
