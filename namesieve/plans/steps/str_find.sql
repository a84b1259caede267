SELECT DISTINCT strain, master_strain, instr(strain, master_strain) - 1 AS pos FROM verdicts
