WITH named AS (
  SELECT DISTINCT v.post, trim(regexp_replace(lower(s.skill), '[\p{Z}\t-\r\x1c-\x1f\x85]+', ' ', 'g')) AS skill
  FROM (SELECT *, row_number() OVER () AS post FROM vacancies) v,
       unnest([key_skills_1, key_skills_2, key_skills_3, key_skills_4, soft_skills_1, soft_skills_2]) s(skill)
),
k AS (SELECT * FROM named WHERE skill <> ''),
n AS (SELECT skill, count(*) AS n FROM k GROUP BY skill),
p AS (SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings
      FROM k a JOIN k b ON a.post = b.post AND a.skill < b.skill GROUP BY 1, 2)
SELECT skill_a, skill_b, postings, postings * (SELECT count(*) FROM vacancies) / (a.n * b.n) AS lift
FROM p JOIN n a ON a.skill = skill_a JOIN n b ON b.skill = skill_b
ORDER BY postings DESC, skill_a, skill_b
