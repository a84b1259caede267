SELECT strain, first(master_strain ORDER BY length(master_strain), master_strain) AS master_strain,
       count(*) AS n_terms
FROM unmatched JOIN terms ON contains(master_strain, strain)
WHERE length(strain) >= 6
GROUP BY strain
