SELECT strain, master_strain FROM added_rows
UNION ALL
SELECT DISTINCT strain, NULL FROM strain_matches WHERE EXISTS (FROM pending)
UNION ALL
SELECT strain, master_strain FROM strain_matches WHERE NOT EXISTS (FROM pending)
