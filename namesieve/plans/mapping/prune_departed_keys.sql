SELECT DISTINCT strain, master_strain FROM strain_matches SEMI JOIN all_keys USING (strain)
