SELECT strain, master_strain FROM full_mapping
