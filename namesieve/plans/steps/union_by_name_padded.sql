SELECT DISTINCT strain FROM strain_matches
UNION ALL BY NAME
SELECT strain, master_strain FROM added_rows
