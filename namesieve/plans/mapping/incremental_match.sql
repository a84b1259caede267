SELECT strain, master_strain FROM strain_matches
UNION ALL
SELECT strain, master_strain FROM added_rows
