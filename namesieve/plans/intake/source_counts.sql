SELECT s.source, count(r.source) AS n_rows,
       count(DISTINCT [r.name]) FILTER (r.source IS NOT NULL) AS n_names,
       count(DISTINCT r.strain) AS n_keys
FROM sources s LEFT JOIN source_rows r ON r.source = s.source
GROUP BY s.source
