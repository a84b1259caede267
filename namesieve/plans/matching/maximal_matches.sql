SELECT m.strain, m.master_strain
FROM matches m
ANTI JOIN matches wider ON wider.strain = m.strain AND wider.master_strain <> m.master_strain
    AND contains(wider.master_strain, m.master_strain)
