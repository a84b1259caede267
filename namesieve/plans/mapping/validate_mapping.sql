SELECT strain, master_strain,
       CASE WHEN strain IS NULL OR NOT regexp_full_match(strain, '[a-z0-9]+') THEN 'bad_key'
            WHEN master_strain IS NULL THEN 'erased'
            WHEN master_strain = ''
                 AND strain IN (SELECT strain FROM strain_matches WHERE master_strain <> '')
                THEN 'marker_beside_term'
            WHEN NOT contains(strain, master_strain) THEN 'not_contained'
            WHEN master_strain <> '' AND master_strain NOT IN (FROM terms) THEN 'unlisted_term'
            WHEN n_rows > 1 THEN 'repeated' END AS problem,
       n_rows
FROM (SELECT strain, master_strain, count(*) AS n_rows FROM strain_matches GROUP BY ALL)
WHERE problem IS NOT NULL
