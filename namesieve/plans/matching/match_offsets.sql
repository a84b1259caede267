SELECT strain, master_strain, min(start) AS pos, count(*) AS n_occurrences
FROM (SELECT *, unnest(range(length(strain))) AS start FROM matches)
WHERE substr(strain, start + 1, length(master_strain)) = master_strain
GROUP BY ALL
