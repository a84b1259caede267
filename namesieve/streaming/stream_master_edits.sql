SELECT strain, coalesce(master_strain, '') AS master_strain
FROM all_keys LEFT JOIN edited_terms ON contains(strain, master_strain)
