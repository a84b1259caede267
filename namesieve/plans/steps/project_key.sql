SELECT strain FROM pending JOIN entries ON contains(strain, master_strain)
