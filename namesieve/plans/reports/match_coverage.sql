SELECT CASE grouping(source, category) WHEN 0 THEN 'category' WHEN 1 THEN 'source' ELSE 'all' END
           AS grain,
       source, category,
       count(*) AS n_rows,
       count(*) FILTER (is_matched) AS n_matched_rows,
       count(DISTINCT strain) AS n_keys,
       count(DISTINCT strain) FILTER (is_matched) AS n_matched_keys,
       n_matched_rows / nullif(n_rows, 0) AS match_rate
FROM (SELECT *, strain IN (SELECT strain FROM matches) AS is_matched FROM source_rows)
GROUP BY ROLLUP (source, category)
