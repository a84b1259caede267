SELECT strain, '' AS master_strain
FROM all_keys ANTI JOIN entries ON contains(strain, master_strain)
