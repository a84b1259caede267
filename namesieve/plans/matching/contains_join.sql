SELECT * FROM all_keys JOIN entries ON contains(strain, master_strain)
