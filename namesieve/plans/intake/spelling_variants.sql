SELECT strain, count(*) AS n_spellings, sum(n)::BIGINT AS n_rows,
       first(name ORDER BY n DESC, name) AS usual_name, max(n) AS usual_rows
FROM (SELECT strain, name, count(*) AS n FROM source_rows WHERE strain IS NOT NULL GROUP BY ALL)
GROUP BY strain
HAVING count(*) > 1
