SELECT DISTINCT strain, master_strain FROM verdicts WHERE contains(strain, master_strain)
