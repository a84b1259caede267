SELECT seen_at::DATE AS seen_day, coalesce(master_strain, '') AS master_strain, count(*) AS n_rows,
       count(*) FILTER (loaded_at > seen_at + INTERVAL 24 HOUR) AS n_late
FROM source_rows LEFT JOIN matches USING (strain)
WHERE source = 'retail' AND strain IS NOT NULL AND seen_at IS NOT NULL
GROUP BY ALL
