WITH held AS (SELECT DISTINCT strain, master_strain FROM strain_matches WHERE strain <> ''),
wanted AS (
    SELECT strain, coalesce(master_strain, '') AS master_strain
    FROM (SELECT DISTINCT strain FROM held) LEFT JOIN terms ON contains(strain, master_strain)
)
SELECT *, 'insert' AS change_kind FROM (FROM wanted EXCEPT FROM held)
UNION ALL
SELECT *, 'delete' FROM (FROM held EXCEPT FROM wanted)
