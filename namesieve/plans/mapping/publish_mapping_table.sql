WITH kept AS (
    SELECT strain, master_strain FROM strain_matches SEMI JOIN all_keys USING (strain)
    QUALIFY count(master_strain) OVER (PARTITION BY strain) > 0
)
SELECT * FROM kept
UNION ALL
SELECT strain, coalesce(master_strain, '')
FROM (SELECT * FROM all_keys ANTI JOIN kept USING (strain)) LEFT JOIN matches USING (strain)
