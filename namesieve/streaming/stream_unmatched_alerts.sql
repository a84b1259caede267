SELECT strain, count(*) AS n_stores, list(first_seen ORDER BY first_seen)[3] AS reached_at
FROM (
    SELECT strain, store_id, min(seen_at) AS first_seen
    FROM source_rows JOIN unmatched USING (strain)
    WHERE source = 'retail' AND store_id IS NOT NULL AND seen_at IS NOT NULL
    GROUP BY ALL
)
GROUP BY strain
HAVING count(*) >= 3
