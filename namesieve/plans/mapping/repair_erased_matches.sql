WITH erased AS (
    SELECT strain FROM strain_matches WHERE strain <> ''
    GROUP BY ALL HAVING count(master_strain) = 0
)
SELECT strain, master_strain FROM strain_matches ANTI JOIN erased USING (strain)
UNION ALL
SELECT strain, coalesce(master_strain, '')
FROM erased LEFT JOIN terms ON contains(strain, master_strain)
