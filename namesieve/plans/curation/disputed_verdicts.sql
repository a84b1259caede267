SELECT strain, master_strain,
       count(*) FILTER (accepted) AS n_accepted,
       count(*) FILTER (NOT accepted) AS n_rejected,
       max(reviewed_at) FILTER (accepted) AS last_accepted_at,
       max(reviewed_at) FILTER (NOT accepted) AS last_rejected_at
FROM verdicts
WHERE master_strain <> ''
GROUP BY strain, master_strain
HAVING n_accepted > 0 AND n_rejected > 0
