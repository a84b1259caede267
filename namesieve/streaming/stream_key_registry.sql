SELECT strain, count(*) AS n_rows, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
       bool_or(source = 'retail') AS in_retail
FROM listings
WHERE strain IS NOT NULL
GROUP BY strain
