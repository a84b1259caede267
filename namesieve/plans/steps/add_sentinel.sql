SELECT strain, '' AS master_strain FROM pending ANTI JOIN entries ON contains(strain, master_strain)
