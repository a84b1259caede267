SELECT master_strain,
       count(*) FILTER (accepted AND hit) AS n_true,
       count(*) FILTER (NOT accepted AND hit) AS n_false,
       count(*) FILTER (accepted AND NOT hit) AS n_missed,
       n_true / nullif(n_true + n_false, 0) AS match_precision,
       n_true / nullif(n_true + n_missed, 0) AS match_recall
FROM (SELECT *, contains(strain, master_strain) AS hit FROM verdicts WHERE master_strain <> '')
GROUP BY master_strain
