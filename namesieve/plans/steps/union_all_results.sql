SELECT strain, master_strain FROM added_rows
