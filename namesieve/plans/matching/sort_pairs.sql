SELECT row_number() OVER (ORDER BY strain, master_strain) - 1 AS sort_pos, strain, master_strain
FROM all_keys JOIN entries ON contains(strain, master_strain)
