SELECT source, row_id AS listing_id, strain, master_strain,
       CASE WHEN master_strain IS NOT NULL THEN 'matched'
            WHEN strain IS NULL THEN 'no_key'
            WHEN strain IN (FROM pending) THEN 'pending'
            WHEN strain IN (SELECT strain FROM strain_matches WHERE master_strain = '')
                THEN 'unmatched'
            ELSE 'erased' END AS match_state
FROM listings
LEFT JOIN (SELECT DISTINCT strain, master_strain FROM strain_matches WHERE master_strain <> '')
    USING (strain)
