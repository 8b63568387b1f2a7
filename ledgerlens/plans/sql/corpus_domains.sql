WITH s AS (SELECT source, count(*) AS documents, coalesce(sum(n_chars), 0) AS chars FROM documents GROUP BY source),
d AS (SELECT s.*, lower(trim(c.domain)) AS domain FROM s LEFT JOIN corpus_sources c ON s.source = c.source)
SELECT source, domain, documents, chars, 100.0 * documents / sum(documents) OVER (PARTITION BY domain) AS pct_of_domain,
       100.0 * sum(documents) OVER (PARTITION BY domain) / sum(documents) OVER () AS domain_pct
FROM d
