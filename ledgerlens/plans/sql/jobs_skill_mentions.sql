WITH s AS (
  SELECT id, unnest([key_skills_1, key_skills_2, key_skills_3, key_skills_4,
                     soft_skills_1, soft_skills_2]) AS raw
  FROM vacancies
),
n AS (
  SELECT id, trim(regexp_replace(lower(raw), '[\p{Z}\t-\r\x1c-\x1f\x85]+', ' ', 'g')) AS skill
  FROM s
)
SELECT skill, count(*) AS mentions, count(DISTINCT id) AS vacancies
FROM n
WHERE skill IS NOT NULL AND skill <> ''
GROUP BY skill
ORDER BY mentions DESC, skill
