SELECT strain,
       coalesce(
           first(master_strain ORDER BY -length(master_strain), instr(strain, master_strain)), ''
       ) AS master_strain,
       count(master_strain) AS n_terms
FROM all_keys LEFT JOIN matches USING (strain)
GROUP BY strain
