SELECT strain FROM strain_matches
