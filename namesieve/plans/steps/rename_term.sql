SELECT master_strain FROM entries
