WITH tried AS (
    SELECT strain, date_trunc('month', min(loaded_at))::DATE AS run_month
    FROM source_rows
    WHERE strain IS NOT NULL AND loaded_at IS NOT NULL
    GROUP BY strain
)
SELECT DISTINCT strain, coalesce(master_strain, '') AS master_strain, run_month
FROM tried
LEFT JOIN entries ON master_strain <> '' AND contains(strain, master_strain)
    AND (added_at IS NULL OR added_at < run_month + INTERVAL 1 MONTH)
